"""Near duplicates by MinHash and odd sketches.

The similarity of two texts is the share of word shingles they have in common.

1. Each text gives MinHash samples. Bands of samples bring similar texts together,
   and all samples, folded into a bitmap of parities (an odd sketch), tell from the
   number of differing bits how similar two texts are.
2. Texts with the same set of shingles are represented by one of them.
3. Texts that share a band and have close sketches form families. No link crosses
   the border of a family.
4. Within a family, links are confirmed on the full sets of shingles.

A band or family is searched outward from one text at a time, and only among texts
not reached yet; so copies of one text take little more than one comparison each,
and no list of pairs is made. Groups that exceed a task are split, see ``linked``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import saved, sent_if_small, text_slices, without_rows
from revlens.llm.components import connected_components
from revlens.llm.words import Words, mix, shingles

#: Bands of MinHash samples. Two texts of similarity s share one with probability
#: 1 - (1 - s^ROWS)^BANDS, which is 0.999997 at 0.8.
BANDS, ROWS = 32, 5
SKETCH_BITS = 1024
#: Members of a band or family that one task compares with each other, and their bytes.
GROUP_ROWS, GROUP_BYTES = 4096, 32 << 20
#: Members of a larger one that all its parts have in common.
HUBS = 16
#: Memory that members take, with what comes with their data.
MEMBER_BYTES = "sum(octet_length(data) + 64)"

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_XOR, _FACTOR = (_SEEDS[::2] >> np.uint64(32)).astype(np.uint32), _SEEDS[1::2].astype(np.uint32) | np.uint32(1)


def sketch_limit(similarity: float) -> int:
    """Differing bits up to which two odd sketches may belong to texts this similar.

    Allows five standard deviations for the samples that differ and three for
    differing samples that fall on the same bit.
    """
    samples = BANDS * ROWS
    differing = samples * (1 - similarity) + 5 * (samples * similarity * (1 - similarity)) ** 0.5 + 1
    bits = SKETCH_BITS / 2 * (1 - np.exp(-4 * differing / SKETCH_BITS))
    return int(bits + 3 * bits**0.5)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, end to end, and where each text's begin."""
    words = Words(column, lower=True)
    runs, first = shingles(words.hashes(), words.first, width)
    for i in range(len(first) - 1):
        runs[first[i]:first[i + 1]].sort()
    new = np.ones(len(runs), dtype=bool)
    new[1:] = runs[1:] != runs[:-1]
    new[first[:-1][first[:-1] < len(runs)]] = True
    return runs[new], np.concatenate(([0], np.cumsum(new)))[first]


def text_sketches(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """Per document: number of shingles, digest of the set, band hashes and odd sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            sets, first = shingle_sets(batch.column(text), width)
            size = np.diff(first)
            full = np.flatnonzero(size)
            begin = first[:-1][full]
            samples = np.zeros((len(full), BANDS * ROWS), dtype=np.uint32)
            short = sets.astype(np.uint32)
            for k in range(BANDS * ROWS if len(full) else 0):
                samples[:, k] = np.minimum.reduceat((short ^ _XOR[k]) * _FACTOR[k], begin)
            bands = np.zeros((len(full), BANDS), dtype=np.uint64)
            for k in range(ROWS):
                bands = mix(bands + samples[:, k::ROWS] + _SEEDS[:BANDS])
            bits = (mix(samples + _SEEDS[:BANDS * ROWS]) % np.uint64(SKETCH_BITS)).astype(np.int64)
            rows = np.arange(len(full))[:, None] * SKETCH_BITS
            parity = np.bincount((rows + bits).ravel(), minlength=len(full) * SKETCH_BITS) & 1
            sketches = np.packbits(parity.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)
            digest = np.zeros((len(full), 2), np.uint64)
            if len(full):
                digest[:, 0], digest[:, 1] = np.add.reduceat(mix(sets), begin), np.bitwise_xor.reduceat(sets, begin)
            out: list[list] = [[None] * batch.num_rows for _ in range(3)]
            for i, row in enumerate(full.tolist()):
                out[0][row], out[1][row], out[2][row] = digest[i].tobytes(), bands[i].view(np.int64), sketches[i].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(doc_id), pa.array(size.astype(np.int64)), pa.array(out[0], pa.binary()),
                 pa.array(out[1], pa.list_(pa.int64())), pa.array(out[2], pa.binary())],
                ["id", "n_shingles", "set", "bands", "sketch"])

    return docs.select(F.col(doc_id).cast("long").alias(doc_id), text).mapInArrow(
        sketch, "id bigint, n_shingles bigint, set binary, bands array<bigint>, sketch binary")


def _search(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Components of ``size`` rows by whatever ``near(row, others)`` connects: a label per row."""
    left, reached, labels = np.arange(size), [], np.arange(size)
    while len(left):
        if reached:
            row = reached.pop()
        else:
            row, left = int(left[0]), left[1:]
        hit = near(row, left)
        labels[left[hit]] = labels[row]
        reached += left[hit].tolist()
        left = left[~hit]
    return labels


def sketch_links(sketches: list[bytes], similarity: float) -> np.ndarray:
    """Connect the rows whose odd sketches allow the similarity."""
    bits, limit = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1), sketch_limit(similarity)
    return _search(len(bits), lambda row, others: np.bitwise_count(bits[others] ^ bits[row]).sum(1) <= limit)


def set_links(sets: list[bytes], similarity: float) -> np.ndarray:
    """Connect the rows whose sets of 64-bit shingles have at least the similarity (in whole percent)."""
    percent = round(100 * similarity)
    size = np.array([len(s) // 8 for s in sets])
    first = np.concatenate(([0], np.cumsum(size)))
    names, flat = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
    marked = np.zeros(len(names), dtype=bool)

    def near(row: int, others: np.ndarray) -> np.ndarray:
        own = flat[first[row]:first[row + 1]]
        fits = np.flatnonzero((100 * size[others] >= percent * size[row]) & (100 * size[row] >= percent * size[others]))
        hit = np.zeros(len(others), dtype=bool)
        if len(fits):
            some = others[fits]
            begin = np.concatenate(([0], np.cumsum(size[some])))
            marked[own] = True
            at = np.arange(begin[-1]) + np.repeat(first[some] - begin[:-1], size[some])
            common = np.add.reduceat(marked[flat[at]], begin[:-1], dtype=np.int64)
            marked[own] = False
            hit[fits] = 100 * common >= percent * (size[row] + size[some] - common)
        return hit

    return _search(len(sets), near)


def _links_of_groups(members: DataFrame, links: Callable, similarity: float) -> DataFrame:
    """Each id (``a``) and the smallest id linked to it within the ``group`` (``b``); one call takes many groups."""
    parts = max(1, (members.agg(F.expr(MEMBER_BYTES)).first()[0] or 0) // (16 << 20))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("group").combine_chunks()
        groups, ids = table["group"].to_numpy(), table["id"].to_numpy()
        ends = np.append(np.flatnonzero(groups[1:] != groups[:-1]) + 1, len(groups))
        lowest, begin = ids.copy(), 0
        for end in ends.tolist():
            if end - begin > 1:
                labels = links(table["data"].slice(begin, end - begin).to_pylist(), similarity)
                low = np.full(end - begin, np.iinfo(np.int64).max)
                np.minimum.at(low, labels, ids[begin:end])
                lowest[begin:end] = low[labels]
            begin = end
        return pa.table({"a": ids, "b": lowest})

    return (members.select("group", "id", "data", F.pmod("group", F.lit(parts)).alias("part"))
            .groupBy("part").applyInArrow(search, "a bigint, b bigint"))


def linked(members: DataFrame, links: Callable, similarity: float, group_rows: int = GROUP_ROWS,
           group_bytes: int = GROUP_BYTES, disjoint: bool = False) -> DataFrame:
    """Components of all links within groups: ``node`` and ``component``.

    ``members`` has ``group`` (a hash), ``id`` and ``data``. With ``disjoint`` groups, where no id is in
    two, the components within groups are the result. A group above ``group_rows`` or
    ``group_bytes`` is dealt to parts that share a few members, which joins most of a group of copies
    into one component. The members outside that component are dealt to blocks of the same
    bounds, and each block is compared with each part. So no link between parts is lost, and no
    comparison holds more than a block and a part, however many members are outside.
    """

    def pieces(rows: str, size: str) -> Column:
        return F.greatest(F.ceil(F.col(rows) / group_rows), F.ceil(F.col(size) / group_bytes), F.lit(1)).cast("int")

    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("count"), F.expr(MEMBER_BYTES).alias("bytes"))
    sizes = saved(sizes.filter("count > 1").withColumn("parts", pieces("count", "bytes")))
    large = saved(sizes.filter("parts > 1"))
    small = members.join(sizes.filter("parts = 1").select("group"), "group", "left_semi")
    if large.isEmpty():
        found = _links_of_groups(saved(small), links, similarity)
        return found.select(F.col("a").alias("node"), F.col("b").alias("component")) if disjoint else connected_components(found)

    def own(pieces: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(pieces)).cast("int")

    def every(pieces: str) -> Column:
        return F.sequence(F.lit(0), F.col(pieces) - 1)

    dealt = saved(members.join(sent_if_small(large.drop("bytes")), "group"))
    share = F.least(F.lit(HUBS) / F.col("count"), 1 / F.col("parts"))
    hub = F.pmod(F.xxhash64("id", "group"), F.lit(1 << 30)) < share * (1 << 30)
    parts = dealt.withColumn("_part", F.explode(F.when(hub, every("parts")).otherwise(F.array(own("parts")))))
    parts = parts.select(F.xxhash64("group", "_part").alias("group"), "id", "data")
    found = connected_components(_links_of_groups(saved(small.unionByName(parts)), links, similarity))

    placed = saved(dealt.join(found, F.col("id") == F.col("node"), "left")
                   .withColumn("component", F.coalesce("component", "id")).drop("node"))
    counts = placed.groupBy("group", "component").agg(F.count(F.lit(1)).alias("rows"), F.expr(MEMBER_BYTES).alias("bytes"))
    main = counts.groupBy("group").agg(F.max(F.struct("rows", "component", "bytes")).alias("_main"),
                                       F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
    main = main.select("group", F.col("_main.component").alias("_main"), (F.col("rows") - F.col("_main.rows")).alias("rows"),
                       (F.col("bytes") - F.col("_main.bytes")).alias("bytes")).filter("rows > 0")
    main = saved(main.select("group", "_main", pieces("rows", "bytes").alias("blocks")))
    # Each member meets all blocks in its own part; one outside also meets all parts in its own block.
    as_part = F.transform(every("blocks"), lambda block: F.struct(block.alias("block"), own("parts").alias("part")))
    as_block = F.transform(every("parts"), lambda part: F.struct(own("blocks").alias("block"), part.alias("part")))
    outside = F.col("component") != F.col("_main")
    met = F.explode(F.when(outside, F.array_union(as_part, as_block)).otherwise(as_part))
    rest = (placed.join(sent_if_small(main), "group").withColumn("_met", met)
            .select(F.xxhash64("group", "_met.block", "_met.part").alias("group"), "id", "data"))
    known = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(known.unionByName(_links_of_groups(saved(rest), links, similarity)))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                    similarity: float = 0.8, group_rows: int = GROUP_ROWS,
                    group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Two documents are linked when the shingles they share are at least
    ``similarity`` (a whole percentage) of those either has. Words are split by ASCII
    white space, A-Z as a-z. A text with fewer than ``width`` words is one shingle; one
    without words, or null, is linked with nothing.

    Returns one row per input row: the id column (a long), ``n_shingles``,
    ``component_id`` (smallest id of the group) and ``kept`` (whether the row has it).
    Rows that repeat an id count as one document; a row without an id is its own group.
    """
    rows = saved(text_sketches(docs, doc_id, text, width))
    full = rows.filter(F.col("set").isNotNull() & F.col("id").isNotNull())
    alike = saved(full.groupBy("set", "n_shingles").agg(F.min("id").alias("node")))
    distinct = full.join(alike.select("set", F.col("node").alias("id")), ["set", "id"], "left_semi")
    distinct = distinct.dropDuplicates(["set", "id"])

    banded = distinct.select("id", F.posexplode("bands").alias("band", "value"))
    banded = saved(banded.select("id", F.xxhash64("band", "value").alias("group")))
    shared = banded.join(banded.groupBy("group").count().filter("count > 1").select("group"), "group", "left_semi")
    members = saved(shared.join(distinct.select("id", F.col("sketch").alias("data")), "id"))
    families = saved(linked(members, sketch_links, similarity, group_rows, group_bytes))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            flat, first = shingle_sets(batch.column(text), width)
            data = [flat[first[i]:first[i + 1]].tobytes() for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("group"), batch.column("id"), pa.array(data, pa.binary())],
                                             ["group", "id", "data"])

    sources = docs.select(F.col(doc_id).cast("long").alias("_id"), F.col(text).alias(text))
    whole = saved(sources.join(sent_if_small(families), F.col("_id") == F.col("node"))
                  .select(F.xxhash64("component").alias("group"), F.col("node").alias("id"), text)
                  .mapInArrow(sets, "group bigint, id bigint, data binary"))
    joined = linked(whole, set_links, similarity, group_rows, group_bytes, disjoint=True)

    known = alike.join(joined, "node", "left").select("set", "n_shingles", F.coalesce("component", "node").alias("_low"))
    found = rows.select("id", "n_shingles", "set").join(known, ["set", "n_shingles"], "left")
    return found.select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("_low", "id").alias("component_id"),
                        F.coalesce(F.col("id") == F.coalesce("_low", "id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                         similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id."""
    found = saved(near_duplicates(docs, doc_id, text, width, similarity).withColumnRenamed(doc_id, "_id"))
    return without_rows(docs, found, {"_id": docs[doc_id].cast("long")})
