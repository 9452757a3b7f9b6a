"""Score texts with a recurrent language model trained on the corpus.

Word counts come from the whole training part. The most frequent words are the network's
vocabulary; any other word is scored as "another word", times its share of these. The
network is trained where the texts are: the training texts are dealt to rounds, each task
trains a copy on those of the round that it reads, and the copies are averaged after each
round. Every text is trained on once and then scored, both to its end with the network's
state carried along.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import added_vectors, arrays_of, saved, text_slices, vector_rows
from revlens.llm.gru import Network
from revlens.llm.words import Words, mix

#: Words of the network's vocabulary, and rounds of training.
VOCABULARY, ROUNDS = 2048, 2
#: Tokens that a task trains on together; texts advance side by side, so that more at once take less time.
TRAINED_TOGETHER = 4 << 20
#: Text behind one part of the word counts, in bytes.
PART_BYTES = 32 << 20
#: Text whose words are dealt and scored together, in bytes.
PIECE_BYTES = 8 << 20


def _digest(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit digest of the words of each text."""
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes + place.astype(np.uint64)))))
    return sums[first[1:]] - sums[first[:-1]]


class Piece:
    """The distinct words of a piece of text, in order of their part and hash.

    ``which`` has each word's place in that order. ``key`` names the piece by its texts, so that
    reading the same texts again gives the same key.
    """

    def __init__(self, words: Words, ids: pa.Array, parts: int):
        self.hashes = words.hashes()
        self.digests = _digest(self.hashes, words.first)
        named = mix(ids.fill_null(-1).to_numpy(zero_copy_only=False).view(np.uint64)) + self.digests
        self.key = int(np.add.reduce(mix(named + np.arange(len(named), dtype=np.uint64))).view(np.int64))
        distinct, which = np.unique(self.hashes, return_inverse=True)
        part = (mix(distinct) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order), dtype=np.uint32)
        self.distinct, self.which = distinct[order], place[which]
        self.edges = np.searchsorted(part[order], np.arange(parts + 1))


def word_statistics(rows: DataFrame, parts: int) -> DataFrame:
    """Counts of all words in the training texts of ``rows`` (``id``, ``text``, ``train``).

    Words are dealt to ``parts`` by hash. The distinct words of a piece of text travel as one array
    per part, and their counts travel back as another. Returns rows of three kinds: "piece" with
    the counts for one piece (``key``) and part, "word" with the most frequent words, and
    "total" with all and distinct words.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", PIECE_BYTES):
            words = Words(batch["text"], lower=True)
            piece = Piece(words, batch["id"], parts)
            train = np.repeat(batch["train"].to_numpy(zero_copy_only=False).astype(bool), words.counts())
            seen = np.bincount(piece.which[train], minlength=len(piece.distinct)).astype(np.uint32)
            own = [(k, slice(piece.edges[k], piece.edges[k + 1])) for k in np.flatnonzero(np.diff(piece.edges)).tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in own], pa.int64()), pa.array([piece.key] * len(own), pa.int64()),
                 pa.array([piece.distinct[x].tobytes() for _, x in own], pa.binary()),
                 pa.array([seen[x].tobytes() for _, x in own], pa.binary())], ["part", "key", "words", "seen"])

    top = 8 * VOCABULARY // parts + 32

    def count(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(v, np.uint64) for v in table["words"].to_pylist()]
        seen = np.concatenate([np.frombuffer(v, np.uint32) for v in table["seen"].to_pylist()])
        distinct, which = np.unique(np.concatenate(words), return_inverse=True)
        counts = np.bincount(which, seen, len(distinct)).astype(np.int64)
        edges = np.cumsum([0, *map(len, words)])
        often = np.argsort(-counts, kind="stable")[:top]
        often = often[counts[often] > 0]
        back = [counts[which[edges[i]:edges[i + 1]]].tobytes() for i in range(len(words))]
        size = len(words), len(often)
        return pa.table({
            "kind": ["piece"] * size[0] + ["word"] * size[1] + ["total"],
            "key": pa.array(table["key"].to_pylist() + distinct[often].view(np.int64).tolist() + [0], pa.int64()),
            "part": pa.array(table["part"].to_pylist() + [0] * (size[1] + 1), pa.int64()),
            "value": pa.array([0] * size[0] + counts[often].tolist() + [int(counts.sum())], pa.int64()),
            "known": pa.array([0] * (size[0] + size[1]) + [int((counts > 0).sum())], pa.int64()),
            "counts": pa.array(back + [None] * (size[1] + 1), pa.binary())})

    dealt = rows.mapInArrow(deal, "part bigint, key bigint, words binary, seen binary")
    return dealt.groupBy("part").applyInArrow(
        count, "kind string, key bigint, part bigint, value bigint, known bigint, counts binary")


def _tokens(words: Words, vocabulary: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Network tokens of each text with its end token, where each text begins, and word hashes."""
    hashes, size = words.hashes(), len(vocabulary)
    place = np.minimum(np.searchsorted(vocabulary, hashes), max(size - 1, 0))
    own = np.where(vocabulary[place] == hashes, rank[place], size) if size else np.zeros(len(hashes), np.int64)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(len(hashes) + len(first) - 1, size + 1)
    tokens[np.arange(len(hashes)) + np.repeat(np.arange(len(first) - 1), words.counts())] = own
    return tokens, first, hashes


def train_network(rows: DataFrame, vocabulary: np.ndarray, rank: np.ndarray, counts: np.ndarray,
                  rounds: int = ROUNDS) -> Network:
    """Average, round by round, of networks that tasks train on their whole texts, weighted by tokens.

    Each text belongs to one round, by its id.
    """
    network = Network(counts)
    for turn in range(rounds):
        shared = rows.sparkSession.sparkContext.broadcast(network.flat)

        def train(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, seen = Network(counts, shared.value.copy()), 0
            texts: list[tuple[np.ndarray, np.ndarray]] = []

            def learn() -> int:
                sizes = np.concatenate([np.diff(first) for _, first in texts])
                tokens = np.concatenate([some for some, _ in texts])
                own.train(tokens, np.concatenate(([0], np.cumsum(sizes))))
                texts.clear()
                return len(tokens)

            for batch in text_slices(batches, "text"):
                tokens, first, _ = _tokens(Words(batch["text"], lower=True), vocabulary, rank)
                texts.append((tokens.astype(np.int32), first))
                if sum(len(some) for some, _ in texts) >= TRAINED_TOGETHER:
                    seen += learn()
            if texts:
                seen += learn()
            yield vector_rows("network", np.append(own.flat * float(seen), seen))

        due = F.pmod(F.xxhash64("id"), F.lit(rounds)) == turn
        parts = rows.filter(F.col("train") & due).select("text").mapInArrow(train, "key string, block int, part binary")
        total = added_vectors(parts, len(network.flat) + 1).get("network")
        if total is None or not total[-1]:
            continue
        network = Network(counts, total[:-1] / total[-1])
    return network


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text",
                rounds: int = ROUNDS) -> DataFrame:
    """Log10 probability of each whole text, by word counts and by the network.

    Learns from the rows where ``held_out`` is not true. A text is its lower-case (A-Z) words and one
    end token; null counts as empty. Returns one row per input row: the id column (a long),
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (each token by its smoothed count) and ``score`` (the network's). ``docs`` is read several times
    and must come in the same order each time, as files do; save the result of a shuffle first.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"),
                       (~F.coalesce(held_out, F.lit(False))).alias("train"))
    size, ends = rows.agg(F.sum(F.octet_length("text")), F.count_if("train")).first()
    parts = max(1, -(-(size or 0) // PART_BYTES))
    found = saved(word_statistics(rows, parts))
    all_words, distinct = found.filter("kind = 'total'").agg(F.sum("value"), F.sum("known")).first()
    train_tokens, kinds = int(all_words or 0) + ends, int(distinct or 0) + (ends > 0)
    often = found.filter("kind = 'word'").orderBy(F.desc("value"), "key").limit(VOCABULARY).select("key", "value").collect()
    hashes = np.array([r["key"] for r in often], np.int64).view(np.uint64)
    counts = np.array([r["value"] for r in often])
    rank = np.argsort(hashes)
    vocabulary, other = hashes[rank], train_tokens - ends - counts.sum()
    network = train_network(rows, vocabulary, rank, np.append(counts, [other, ends]), rounds)
    other_share = np.log10(other + 0.1 * (kinds - len(often) + 1))
    logs = np.log10(np.append(counts, [0.9, ends]) + 0.1)  # log10 of 1 for other words
    shared = docs.sparkSession.sparkContext.broadcast(network.flat)
    sizes = np.append(counts, [other, ends])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(sizes, shared.value)
        for batch in text_slices(batches, "text", PIECE_BYTES):
            words = Words(batch["text"], lower=True)
            piece = Piece(words, batch["id"], parts)
            tokens, first, _ = _tokens(words, vocabulary, rank)
            by_network = network.score(tokens, first).astype(np.float64) / np.log(10)
            by_network[tokens == len(vocabulary)] -= other_share
            by_network -= logs[tokens]
            texts = pa.StructArray.from_arrays(
                [batch["id"], batch["train"], pa.array(words.counts()), pa.array(np.add.reduceat(by_network, first[:-1]))],
                ["id", "train", "words", "network"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([piece.key]), arrays_of(texts, np.array([0, len(texts)])),
                 pa.array([piece.which.tobytes()], pa.binary())], ["key", "texts", "which"])

    end, norm = np.log10(ends + 0.1), np.log10(train_tokens + 0.1 * (kinds + 1))

    def combine(scored: pa.Table, counted: pa.Table) -> pa.Table:
        by_part = dict(zip(counted["part"].to_pylist(), counted["counts"].to_pylist(), strict=True))
        counts = np.frombuffer(b"".join(by_part[k] for k in sorted(by_part)), np.int64)
        out = []
        for texts, which in zip(scored["texts"].to_pylist(), scored["which"].to_pylist(), strict=True):
            own = counts[np.frombuffer(which, np.uint32)]
            first = np.cumsum([0] + [t["words"] for t in texts])
            sums = np.concatenate(([0], np.cumsum(np.log10(own + 0.1))))
            known = np.concatenate(([0], np.cumsum(own > 0)))
            value = sums[first[1:]] - sums[first[:-1]] + end
            size = np.diff(first) + 1
            out.append(pa.table({
                doc_id: pa.array([t["id"] for t in texts], pa.int64()), "held_out": [not t["train"] for t in texts],
                "n_tokens": size, "n_known": known[first[1:]] - known[first[:-1]] + int(ends > 0),
                "train_tokens": np.full(len(texts), train_tokens), "base_score": value - size * norm,
                "score": value + np.array([t["network"] for t in texts])}))
        return pa.concat_tables(out or [empty])

    texts = "array<struct<id:bigint,train:boolean,words:bigint,network:double>>"
    scored = rows.mapInArrow(score, f"key bigint, texts {texts}, which binary")
    schema = (f"`{doc_id}` bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
              "base_score double, score double")
    empty = docs.sparkSession.createDataFrame([], schema).toArrow()
    counted = found.filter("kind = 'piece'").select("key", "part", "counts")
    return scored.groupBy("key").cogroup(counted.groupBy("key")).applyInArrow(combine, schema)
