"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and read from the cluster's shared checkpoint folder.

    A lost executor loses none of it, and later steps do not recompute it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """Remainder that deals documents into training and held-out parts."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``max_bytes`` of text, or one text.

    Array operations on a piece then need little memory however long the
    texts of a batch are.
    """
    for batch in batches:
        lengths = batch.column(column).cast(pa.large_string()).fill_null("")
        lengths = np.diff(np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset:lengths.offset + len(lengths) + 1])
        begin, size = 0, 0
        for i, length in enumerate(lengths):
            if size and size + length > max_bytes:
                yield batch.slice(begin, i - begin)
                begin, size = i, 0
            size += length
        if begin < batch.num_rows:
            yield batch.slice(begin)
    # A worker waits for its next task with little memory, so that others beside it have room.
    pa.default_memory_pool().release_unused()


def arrays_of(values: np.ndarray | pa.Array, first: np.ndarray) -> pa.ListArray:
    """One list per row: row i holds ``values[first[i]:first[i + 1]]``."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), values)


def sent_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``df``, marked for broadcast when it has at most ``max_rows`` rows.

    Above that Spark joins it by a shuffle. Pass narrow, saved frames.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def without_rows(docs: DataFrame, decided: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """``docs`` without the rows that ``decided`` drops.

    ``decided`` has one row per document: the ``keys`` (name to the column of
    ``docs`` it equals) and ``kept``. Where rows with equal keys are partly
    kept, one of them stays. Only the keys of dropped rows are joined.
    """
    dropped = saved(decided.filter(~F.col("kept")).select(*keys).distinct())
    partly = saved(dropped.join(decided.filter("kept").select(*keys), list(keys), "left_semi"))

    def match(other: DataFrame) -> Column:
        out = F.lit(True)
        for name, column in keys.items():
            out = out & column.eqNullSafe(other[name])
        return out

    rest = docs.join(sent_if_small(dropped), match(dropped), "left_anti")
    if partly.isEmpty():
        return rest
    marked = docs.join(sent_if_small(partly), match(partly), "left_semi")
    names = [f"_key{i}" for i in range(len(keys))]
    once = marked.withColumns(dict(zip(names, keys.values(), strict=True))).dropDuplicates(names).drop(*names)
    return rest.unionByName(once)


#: Numbers in one row of a long vector; rows of the same place are added up together.
BLOCK = 4096


def vector_rows(key: str, values: np.ndarray) -> pa.RecordBatch:
    """A vector as rows of ``key``, ``block`` and ``part``, without blocks of zeros."""
    values = np.ascontiguousarray(values, np.float64).ravel()
    starts = [i for i in range(0, len(values), BLOCK) if values[i:i + BLOCK].any()]
    return pa.RecordBatch.from_arrays(
        [pa.array([key] * len(starts), pa.string()), pa.array([i // BLOCK for i in starts], pa.int32()),
         pa.array([values[i:i + BLOCK].tobytes() for i in starts], pa.binary())], ["key", "block", "part"])


def added_vectors(parts: DataFrame, size: int) -> dict[str, np.ndarray]:
    """Sum of the vectors of each key, from the rows that tasks made with ``vector_rows``.

    Blocks are added on the executors, one block of one key at a time; the driver
    receives one vector of ``size`` numbers for each key.
    """

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, first = 0.0, None
        for batch in rows:
            for i in range(batch.num_rows):
                first = batch.slice(i, 1) if first is None else first
                total = total + np.frombuffer(batch["part"][i].as_py(), np.float64)
        yield pa.RecordBatch.from_arrays([first["key"], first["block"], pa.array([total.tobytes()], pa.binary())],
                                         ["key", "block", "part"])

    out: dict[str, np.ndarray] = {}
    for row in parts.groupBy("key", "block").applyInArrow(add, parts.schema).collect():
        vector = out.setdefault(row["key"], np.zeros(-(-size // BLOCK) * BLOCK))
        part = np.frombuffer(row["part"], np.float64)
        vector[row["block"] * BLOCK:row["block"] * BLOCK + len(part)] = part
    return {key: vector[:size] for key, vector in out.items()}
