"""Token ids of a corpus in compressed files that can be read from any position.

Documents are tokenized in the order of their ids and dealt to shards of about a million
token ids. Each shard is compressed by Re-Pair: pairs of ids that are frequent side by
side are replaced by new symbols, again and again, until that saves next to nothing. A row
of the files holds one shard: the symbols left, the pair that each new symbol stands for,
and how many ids it expands to. The lengths tell which symbols cover a range of ids, so
that a reader expands those alone.

Files are Parquet tables with these columns:

``part``, ``shard``    place of the shard: parts in order, then shards within a part
``n_ids``              ids in the shard
``doc_ids``, ``doc_lengths``  its documents in order, and the ids of each
``base``               the lowest new symbol; smaller numbers are token ids
``symbols``, ``pairs``, ``lengths``  little-endian unsigned 32-bit integers
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.common import text_slices
from revlens.llm.words import Words

#: Token ids after which a shard ends with its current document.
SHARD_IDS = 1 << 20
#: Times that a pair must be replaced in a shard to get a symbol of its own.
LEAST_REPLACED = 16
#: Share of the symbols that a round of replacements must save for another to follow.
LEAST_SAVED = 0.02
#: Words handed to the tokenizer library in one text.
WORDS_PER_CALL = 2048
#: Distinct words whose ids a worker process remembers.
REMEMBERED = 1_500_000

FILE_SCHEMA = ("part int, shard int, n_ids long, doc_ids array<long>, doc_lengths array<long>, base long, "
               "symbols binary, pairs binary, lengths binary")

_SLOT_BITS = 18
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class WordIds:
    """Token ids of words, without begin or end tokens; remembers words it has seen."""

    def __init__(self, contents: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(contents)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        self.pool, self.again = np.zeros(0, np.uint32), np.zeros(0, bool)

    def _forget_rare(self) -> None:
        """Keep only words that came again since the last time."""
        keep = np.flatnonzero(self.again)
        sizes = self.sizes[keep].astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        self.pool = self.pool[np.arange(sizes.sum()) + np.repeat(self.starts[keep] - starts, sizes)]
        self.hashes, self.starts, self.sizes = self.hashes[keep], starts.astype(np.uint32), self.sizes[keep]
        self.again = np.zeros(len(keep), bool)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes = [], []
        for i in range(0, len(words), WORDS_PER_CALL):
            some = words[i:i + WORDS_PER_CALL]
            coded = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.sort(np.array(coded.offsets, np.int64).reshape(-1, 2)[:, 0])
            ids.append(np.array(coded.ids, np.uint32))
            sizes.append(np.diff(np.searchsorted(begins, np.cumsum([len(w) + 1 for w in some])), prepend=0))
        sizes = np.concatenate(sizes)
        starts = len(self.pool) + np.cumsum(sizes) - sizes
        place = np.searchsorted(self.hashes, hashes)
        self.hashes, self.again = np.insert(self.hashes, place, hashes), np.insert(self.again, place, False)
        self.starts, self.sizes = np.insert(self.starts, place, starts), np.insert(self.sizes, place, sizes)
        self.pool = np.concatenate([self.pool, *ids])

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has."""
        distinct, at, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED:
            self._forget_rare()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        self.again[np.searchsorted(self.hashes, distinct[~new])] = True
        if new.any():
            self._learn(distinct[new], [words.word(i) for i in at[new]])
        place = np.searchsorted(self.hashes, distinct)
        sizes = self.sizes[place][which].astype(np.int64)
        ends = np.cumsum(sizes)
        begins = self.starts[place][which] - (ends - sizes)
        total = np.concatenate(([0], ends))
        return self.pool[np.arange(total[-1]) + np.repeat(begins, sizes)], np.diff(total[words.first])


@lru_cache(maxsize=2)
def word_ids(contents: str) -> WordIds:
    """The encoder for a tokenizer file's contents, one per worker process."""
    return WordIds(contents)


def compress(ids: np.ndarray, doc_lengths: np.ndarray, least: int = LEAST_REPLACED
             ) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
    """Re-Pair: symbols, lowest new symbol, pair of each new symbol, and ids each stands for.

    A round counts all pairs of neighbours and replaces the frequent ones together. Where two
    of them overlap, the more frequent wins. No symbol reaches over the end of a document.
    """
    seq = ids.astype(np.uint32)
    base = int(seq.max()) + 1 if len(seq) else 0
    joins = np.ones(len(seq), bool)
    joins[np.cumsum(doc_lengths)[doc_lengths > 0] - 1] = False
    pairs, lengths = [np.zeros((0, 2), np.uint32)], np.ones(0, np.uint32)
    before = 2 * len(seq)
    while 1 < len(seq) < (1 - LEAST_SAVED) * before:
        before = len(seq)
        keys = seq[:-1].astype(np.uint64) << np.uint64(32) | seq[1:]
        ordered = np.sort(keys[joins[:-1]])
        first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(ordered) else np.zeros(0, int)
        counts = np.diff(first, append=len(ordered))
        often = np.flatnonzero(counts >= least)
        if not len(often):
            break
        # Of equally frequent pairs any may come first; in mixed order, many of a repeated phrase win at once.
        often = often[np.lexsort((ordered[first[often]] * _SPREAD, counts[often]))]
        # Frequent pairs by slot of a hash table; of two in one slot, the rarer waits for a later round.
        found = ordered[first[often]]
        table = np.zeros(1 << _SLOT_BITS, np.int32)
        table[(found * _SPREAD) >> np.uint64(64 - _SLOT_BITS)] = np.arange(1, len(found) + 1)
        rank = table[(keys * _SPREAD) >> np.uint64(64 - _SLOT_BITS)]
        rank[(found[rank - 1] != keys) | ~joins[:-1]] = 0
        again = np.flatnonzero((keys[1:] == keys[:-1]) & (rank[1:] > 0)) + 1
        if len(again):  # of a symbol repeated many times, every other pair counts
            run = np.flatnonzero(np.diff(again, prepend=-2) > 1)
            place = np.arange(len(again)) - np.repeat(run, np.diff(run, append=len(again)))
            rank[again[place % 2 == 0]] = 0
        wins = rank > 0
        wins[1:] &= rank[1:] > rank[:-1]
        wins[:-1] &= rank[:-1] > rank[1:]
        at = np.flatnonzero(wins)
        worth = np.bincount(rank[at], minlength=len(found) + 1) >= least
        if not worth.any():
            break
        at = at[worth[rank[at]]]
        new = found[worth[1:]]
        symbol = np.cumsum(worth) - 1 + base + len(lengths)
        added = np.stack([new >> np.uint64(32), new & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        sizes = np.append(lengths, 1)[np.where(added >= base, added - np.int64(base), len(lengths))]
        pairs.append(added)
        lengths = np.concatenate([lengths, sizes.sum(axis=1).astype(np.uint32)])
        seq[at] = symbol[rank[at]]
        joins[at] = joins[at + 1]
        stays = np.ones(len(seq), bool)
        stays[at + 1] = False
        seq, joins = seq[stays], joins[stays]
    return seq, base, np.concatenate(pairs), lengths


def expand(symbols: np.ndarray, base: int, pairs: np.ndarray) -> np.ndarray:
    """The token ids that symbols stand for."""
    while True:
        new = symbols >= base
        if not new.any():
            return symbols
        begins = np.cumsum(1 + new) - 1 - new
        out = np.repeat(symbols, 1 + new)
        both = pairs[symbols[new] - base]
        out[begins[new]], out[begins[new] + 1] = both[:, 0], both[:, 1]
        symbols = out


class Shard:
    """One row of the files, opened for reading."""

    def __init__(self, row: dict):
        self.base = row["base"]
        self.symbols = np.frombuffer(row["symbols"], "<u4")
        self.pairs = np.frombuffer(row["pairs"], "<u4").reshape(-1, 2)
        self.lengths = np.frombuffer(row["lengths"], "<u4")

    def ids(self, begin: int = 0, end: int | None = None) -> np.ndarray:
        """Token ids from ``begin`` up to ``end``; only the symbols that cover them are expanded."""
        if begin == 0 and end is None:
            return expand(self.symbols, self.base, self.pairs)
        sizes = np.ones(len(self.symbols), np.int64)
        new = self.symbols >= self.base
        sizes[new] = self.lengths[self.symbols[new] - self.base]
        ends = np.cumsum(sizes)
        total = int(sizes.sum())
        end = total if end is None else min(end, total)
        if begin >= end:
            return self.symbols[:0]
        one, last = np.searchsorted(ends, begin, "right"), np.searchsorted(ends, end, "left")
        before = ends[one] - sizes[one]
        return expand(self.symbols[one:last + 1], self.base, self.pairs)[begin - before:end - before]


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int,
                      text: str = "text", shard_ids: int = SHARD_IDS) -> None:
    """Write the token ids of all texts to new files below ``path``, in ascending ``doc_id`` order.

    Each document's ids are followed by ``end_id``. A null or empty text has that one id. Rows
    without a ``doc_id`` come first; rows that share one follow each other, repeated ones too.
    A shard ends with the document that fills it, so a very long text makes a long shard. An
    empty table gives files without rows. Other columns are not read.

    ``tokenizer_path`` is a file of the ``tokenizers`` library whose pre-tokenizer drops white
    space; another kind is refused. The driver reads it once.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        contents = file.read()
    if len(word_ids(contents).tokenizer.encode(" \n a \t", add_special_tokens=False)) != 1:
        raise ValueError(f"{tokenizer_path} gives tokens to white space")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        names, ids, lengths = [], [], []

        def packed() -> pa.RecordBatch:
            all_ids, sizes = np.concatenate(ids), np.concatenate(lengths)
            symbols, base, pairs, expansion = compress(all_ids, sizes)
            row = [part, shard, len(all_ids), pa.concat_arrays(names), sizes, base,
                   *[x.astype("<u4").tobytes() for x in (symbols, pairs, expansion)]]
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, FILE_TYPES, strict=True)], list(FILE_NAMES))

        for batch in text_slices(batches, "text"):
            some, sizes = word_ids(contents).encode(Words(batch["text"]))
            ends = np.cumsum(sizes)
            ids.append(np.insert(some, ends, np.uint32(end_id)))
            lengths.append(sizes + 1)
            names.append(batch["doc_id"])
            if sum(map(len, ids)) >= shard_ids:
                yield packed()
                shard += 1
                names, ids, lengths = [], [], []
        if names:
            yield packed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    # The hash spreads rows that share an id, or have none, over several tasks.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(shards, FILE_SCHEMA).write.parquet(path)


FILE_NAMES = ("part", "shard", "n_ids", "doc_ids", "doc_lengths", "base", "symbols", "pairs", "lengths")
FILE_TYPES = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(),
              pa.binary(), pa.binary(), pa.binary())


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part``, ``shard``, ``start`` (ids in all shards before it) and ``n_ids`` of each shard."""
    sizes = spark.read.schema(FILE_SCHEMA).parquet(path).select("part", "shard", "n_ids")
    # One row per task that wrote files; shards are added up within their part.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("inside", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)))
            .join(F.broadcast(parts), "part")
            .select("part", "shard", (F.col("part_start") + F.col("inside")).alias("start"), "n_ids"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``, little-endian unsigned 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                sizes = row["doc_lengths"].flatten().to_numpy()
                ends = np.cumsum(sizes)
                ids = Shard({k: row[k][0].as_py() for k in ("base", "symbols", "pairs", "lengths")}).ids()
                cuts = (np.concatenate(([0], ends)) * 4).astype(np.int32)
                own = pa.BinaryArray.from_buffers(
                    pa.binary(), len(sizes), [None, pa.py_buffer(cuts), pa.py_buffer(ids.astype("<u4"))])
                starts = row["start"][0].as_py() + ends - sizes
                yield pa.RecordBatch.from_arrays([row["doc_ids"].flatten(), pa.array(starts), pa.array(sizes), own],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    placed = files.join(F.broadcast(shard_starts(spark, path).drop("n_ids")), ["part", "shard"])
    return placed.select("start", "doc_ids", "doc_lengths", "base", "symbols", "pairs", "lengths").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary")


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Token ids from position ``start`` up to ``stop`` of the whole corpus.

    Only shards that hold some of them are read, and only the symbols that cover them expanded.
    """
    places = shard_starts(spark, path).filter((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)).collect()
    files = spark.read.schema(FILE_SCHEMA).parquet(path).select("part", "shard", "base", "symbols", "pairs", "lengths")
    out = [np.zeros(0, np.uint32)]
    for place in sorted(places, key=lambda x: x["start"]):
        row = files.filter((F.col("part") == place["part"]) & (F.col("shard") == place["shard"])).first()
        out.append(Shard(row.asDict()).ids(max(0, start - place["start"]), stop - place["start"]))
    return np.concatenate(out)
