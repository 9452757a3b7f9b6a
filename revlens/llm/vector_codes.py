"""Short codes for vectors, by product quantisation trained where the data lies.

A vector is cut into equal parts. Each position has a codebook, and a part is stored as the
number of the nearest entry. Codebooks are trained by Lloyd's rounds. Every task owns the
parts of some entries, dealt by position, entry and a salt that spreads entries with many
parts. In a round, owners look up the nearest entries of the parts they hold, send on only
those that change to another entry, and add up the members they then have. The driver
receives one sum per entry.

All arithmetic is on integers, so results do not depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.common import saved, sent_if_small

#: Components are stored as this many steps a unit.
STEPS = 1024
#: Distances worked out at once.
AT_ONCE = 1 << 22


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components; false for null."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(fine, F.lit(False))


def in_steps(values: np.ndarray, width: int) -> np.ndarray:
    """Components as whole steps, rounded down.

    Beyond some hundred thousand units they stay at the last step whose squared distances fit 64 bits.
    """
    most = 2.0 ** int((62 - np.log2(max(width, 1))) / 2 - 1)
    return np.clip(np.floor(values.astype(np.float64) * STEPS), -most, most).astype(np.int64)


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The closest entry of each row, the first of equals, and its squared distance; both exact."""
    which, distance = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    most = max(np.abs(rows).max(initial=0), np.abs(entries).max(initial=0))
    exact = 4.0 * rows.shape[1] * float(most) ** 2 < 2**53
    step = max(1, AT_ONCE // (len(entries) * (1 if exact else max(1, rows.shape[1]))))
    for i in range(0, len(rows), step):
        some = rows[i:i + step]
        if exact:  # whole numbers below 2^53 stay whole in doubles
            x, c = some.astype(np.float64), entries.astype(np.float64)
            all_distances = (x * x).sum(axis=1)[:, None] - 2 * x @ c.T + (c * c).sum(axis=1)
        else:
            all_distances = ((some[:, None] - entries) ** 2).sum(axis=2)
        which[i:i + step] = all_distances.argmin(axis=1)
        distance[i:i + step] = all_distances.min(axis=1)
    return which, distance


def _parts(vectors: pa.Array, positions: int) -> np.ndarray:
    """Components in steps, by position, vector and place within the part."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    width = len(values) // max(1, len(vectors)) // positions
    return in_steps(values, width).reshape(len(vectors), positions, width).transpose(1, 0, 2)


def _by_entry(which: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(which, kind="stable")
    cuts = np.flatnonzero(np.diff(which[order])) + 1
    for some in np.split(order, cuts):
        if len(some):
            yield int(which[some[0]]), some


def _dealt(vectors: DataFrame, codebooks: np.ndarray, owners: int) -> RDD:
    """Blocks of parts, keyed by position, entry and salt.

    An entry is salted by its share of the parts seen together, so that no key holds more
    than about a quarter of an owner's parts.
    """
    positions, _, width = codebooks.shape

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, blocks = [], []
            for position, rows in enumerate(_parts(batch["vector"], positions)):
                for entry, members in _by_entry(nearest(rows, codebooks[position])[0]):
                    pieces = min(len(members), -(-owners * len(members) // len(rows)))
                    for salt, piece in enumerate(np.array_split(members, pieces)):
                        keys.append((position, entry, salt))
                        blocks.append(rows[piece].tobytes())
            columns = [pa.array(x, pa.int32()) for x in zip(*keys, strict=True)] or [pa.array([], pa.int32())] * 3
            yield pa.RecordBatch.from_arrays([*columns, pa.array(blocks, pa.binary())], ["position", "entry", "salt", "rows"])

    blocks = vectors.mapInArrow(deal, "position int, entry int, salt int, rows binary").rdd
    return blocks.map(lambda x: ((x[0], x[1], x[2]), np.frombuffer(x[3], np.int64).reshape(-1, width)))


def train_codebooks(vectors: DataFrame, first: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Codebooks after ``rounds`` of Lloyd's algorithm, indexed by position, entry and component.

    ``vectors`` has one column, ``vector``, of usable vectors of one length; ``first`` holds the
    codebooks to begin with. An entry becomes the mean of its parts, rounded down; one
    without parts stays as it is.
    """
    codebooks = first.copy()
    entries = first.shape[1]
    owners = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def owner(key: tuple[int, int, int]) -> int:
        return key[0] * entries + key[1] + key[2]

    def looked_up(books: np.ndarray):
        def look_up(block):
            (position, entry, salt), rows = block
            for found, some in _by_entry(nearest(rows, books[position])[0]):
                yield (position, entry, salt), (found, rows[some])
        return lambda blocks: (x for block in blocks for x in look_up(block))

    members = _dealt(vectors, codebooks, owners).partitionBy(owners, owner).persist(StorageLevel.MEMORY_AND_DISK)
    held = [members]
    for step in range(rounds):
        if step:
            found = members.mapPartitions(looked_up(codebooks.copy()), preservesPartitioning=True)
            found.persist(StorageLevel.MEMORY_AND_DISK)
            stay = found.filter(lambda x: x[0][1] == x[1][0]).mapValues(lambda x: x[1])
            move = found.filter(lambda x: x[0][1] != x[1][0]).map(lambda x: ((x[0][0], x[1][0], x[0][2]), x[1][1]))
            # Both sides are dealt alike, so that the union leaves members that stay where they are.
            members = stay.union(move.partitionBy(owners, owner)).persist(StorageLevel.MEMORY_AND_DISK)
            held += [found, members]
        sums = members.map(lambda x: (x[0][:2], (x[1].sum(axis=0), len(x[1])))).reduceByKey(
            lambda a, b: (a[0] + b[0], a[1] + b[1]))
        for (position, entry), (total, count) in sums.collect():
            codebooks[position, entry] = total // count
        for old in held[:-1]:
            old.unpersist()
        held = held[-1:]
    members.unpersist()
    return codebooks


def first_codebooks(vectors: DataFrame, order: str, positions: int, entries: int) -> np.ndarray | None:
    """Parts of the first vectors by ``order``; None if no vector can be cut into ``positions``.

    ``vectors`` has ``order`` and ``vector``. Only vectors as long as the first one count.
    """
    cut = vectors.filter(F.size("vector") % positions == 0)
    one = cut.orderBy(F.col(order).asc_nulls_last(), "vector").first()
    if one is None:
        return None
    same = cut.filter(F.size("vector") == len(one["vector"]))
    rows = same.orderBy(F.col(order).asc_nulls_last(), "vector").limit(entries).collect()
    values = np.array([row["vector"] for row in rows], np.float64).reshape(len(rows), positions, -1)
    return in_steps(values, values.shape[2]).transpose(1, 0, 2)


def compress_vectors(table: DataFrame, vector: str = "embedding", order: str = "vec_id", positions: int = 4,
                     entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """``table`` with ``code`` and ``error`` of each vector, and the codebooks.

    ``code`` has two hex digits for each position, ``error`` is the squared distance to what it
    stands for, in steps of 1/1024. Codebooks begin with the first ``entries`` vectors by
    ``order``; ties go by the vector itself. Rows are left out if their vector is null or has
    null or non-finite components. A vector whose length differs from the first one's, or does
    not divide by ``positions``, has a null code and error. Repeated rows count each and are all
    returned. Columns named ``code`` or ``error`` are replaced. An empty table gives no rows.
    """
    if entries > 256:
        raise ValueError("two hex digits tell at most 256 entries apart")
    names = [c for c in table.columns if c not in ("code", "error")]
    kept = table.select(*[F.col(f"`{c}`") for c in names]).filter(usable(F.col(f"`{vector}`")))
    plain = kept.select(F.col(f"`{order}`").alias("first"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    books = first_codebooks(plain, "first", positions, entries)
    if books is None:
        empty = kept.withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")})
        return empty, np.zeros((positions, 0, 0), np.int64)
    size = positions * books.shape[2]
    books = train_codebooks(plain.filter(F.size("vector") == size).select("vector"), books, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{i:02x}" for i in range(256)])
        for batch in batches:
            vectors = batch[vector]
            fits = np.array([len(v) == size for v in vectors], bool)
            codes, errors = np.full(len(vectors), "", object), np.zeros(len(vectors), np.int64)
            for position, rows in enumerate(_parts(vectors.filter(pa.array(fits)), positions) if fits.any() else ()):
                which, distance = nearest(rows, books[position])
                codes[fits] += digits[which].astype(object)
                errors[fits] += distance
            yield pa.RecordBatch.from_arrays(
                [*[batch[n] for n in names], pa.array(codes, pa.string(), mask=~fits), pa.array(errors, mask=~fits)],
                [*names, "code", "error"])

    added = [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]
    return kept.mapInArrow(encode, T.StructType([*kept.schema.fields, *added])), books


def with_group_sum(table: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows with an equal ``group``, null groups together."""
    sums = saved(table.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name)))
    return table.join(sent_if_small(sums), F.col(group).eqNullSafe(F.col("_group")), "left").drop("_group")


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
