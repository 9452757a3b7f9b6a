"""Exact duplicates by content-defined chunks.

Each text is cut into chunks where its own content says so, and becomes a recipe:
the ordered identifiers of its chunks. An identifier is a 64-bit fingerprint that
has been verified over all chunks: where the SHA-256 digests of two chunks differ
though their fingerprints agree, the identifier also holds the chunk's number
among them. Texts are equal when their ordered lists of identifiers are equal.
Only fingerprints and digests move, never a text, so long documents cost no more
to compare than short ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import arrays_of, saved, text_slices, without_rows
from revlens.llm.words import text_buffer

#: A chunk ends where the top bits of a hash of the last eight bytes are zero,
#: about every 2^11 bytes, within these lengths.
CHUNK_BITS = 11
SHORTEST, LONGEST = 256, 16_384


def chunk_ends(data: bytes, offsets: np.ndarray) -> list[list[int]]:
    """End positions of the chunks of each text; an empty text has none."""
    rolled = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
    factor = 0x01000193
    for step in (1, 2, 4):
        before = rolled[:-step] * np.uint32(factor)
        rolled[step:] += before
        factor = factor * factor % 2**32
    rolled *= np.uint32(0x9E3779B1)
    marks = np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    first = np.searchsorted(marks, offsets)
    out = []
    for i in range(len(offsets) - 1):
        begin, end, ends = int(offsets[i]), int(offsets[i + 1]), []
        # The shortest length also passes over marks whose eight bytes began in the text before.
        for mark in [*marks[first[i]:first[i + 1]].tolist(), end]:
            while mark - begin > LONGEST:
                begin += LONGEST
                ends.append(begin)
            if mark == end or mark - begin >= SHORTEST:
                if mark > begin:
                    ends.append(mark)
                begin = mark
        out.append(ends)
    return out


def text_recipes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 fingerprint_bits: int = 64) -> DataFrame:
    """One row per document: ``_id``, ``text_sha256``, and its chunks' ``_prints`` and ``_digests``."""
    keep = np.uint64(2**fingerprint_bits - 1)

    def recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            data, offsets = text_buffer(batch.column(text), lower=True)
            whole, digests, first = [], [], [0]
            for i, ends in enumerate(chunk_ends(data, offsets)):
                begin = int(offsets[i])
                whole.append(hashlib.sha256(data[begin:int(offsets[i + 1])]).hexdigest())
                for end in ends:
                    digests.append(hashlib.sha256(data[begin:end]).digest())
                    begin = end
                first.append(len(digests))
            prints = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)[:, 0] & keep
            first = np.array(first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(doc_id), pa.array(whole, pa.string()), arrays_of(prints.astype(np.int64), first),
                 arrays_of(pa.array(digests, pa.binary()), first)],
                ["_id", "text_sha256", "_prints", "_digests"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        recipes, f"_id {kind}, text_sha256 string, _prints array<bigint>, _digests array<binary>")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     fingerprint_bits: int = 64) -> DataFrame:
    """Group documents with equal texts, A-Z and a-z counting as the same letters.

    Returns one row per input row: the id column, ``keep_id`` (largest id of the
    group), ``group_size``, ``kept`` (true for one row of each group, one with
    ``keep_id``) and ``text_sha256`` of the lower-cased text. A null text counts as
    empty, and all empty texts form one group; a null id is less than any other.
    """
    rows = saved(text_recipes(docs, doc_id, text, fingerprint_bits)
                 .withColumn("_row", F.monotonically_increasing_id()))
    chunks = rows.select("_row", F.posexplode(F.arrays_zip("_prints", "_digests")).alias("_at", "_chunk"))
    chunks = chunks.select("_row", "_at", "_chunk._prints", "_chunk._digests")
    among = Window.partitionBy("_prints").orderBy("_digests")
    doubtful = (chunks.groupBy("_prints").agg(F.min("_digests").alias("_a"), F.max("_digests").alias("_b"))
                .filter("_a <> _b").select("_prints"))
    numbered = (chunks.join(doubtful, "_prints", "left_semi").select("_prints", "_digests").distinct()
                .withColumn("_number", F.row_number().over(among)))
    numbers = (chunks.join(numbered, ["_prints", "_digests"]).groupBy("_row")
               .agg(F.sort_array(F.collect_list(F.struct("_at", "_number"))).alias("_numbers")))
    identified = (rows.drop("_digests").join(numbers, "_row", "left")
                  .withColumn("_numbers", F.coalesce("_numbers", F.array().cast("array<struct<_at:int,_number:int>>"))))
    recipe = ["_prints", "_numbers"]
    groups = identified.groupBy(*recipe).agg(F.max(F.struct("_id", "_row")).alias("_stays"),
                                             F.count(F.lit(1)).alias("group_size"))
    return identified.join(groups, recipe).select(
        F.col("_id").alias(doc_id), F.col("_stays._id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_stays._row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest id."""
    found = saved(exact_duplicates(docs, doc_id, text).withColumnRenamed(doc_id, "_id"))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    digest = F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), letters, letters.lower()).cast("binary"), 256)
    return without_rows(docs, found, {"_id": docs[doc_id], "text_sha256": digest})
