"""Find benchmark passages in documents, also reworded ones.

Benchmark passages span a latent semantic space: the leading right singular vectors of
their TF-IDF matrix, found by a randomised singular value decomposition whose products
are summed up on the executors. A passage longer than a window counts there as several
pieces, each short enough to lie in one window as a whole. Every document is read in
overlapping windows, and each window is folded into that space. A window whose direction
is close to a piece's is a candidate. It is confirmed by the longest common subsequence of
words: most of the whole passage must stand there in order, or, for a paraphrase, a good
part of it together with the passage's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import added_vectors, saved, text_slices, vector_rows, without_rows
from revlens.llm.words import Words

#: Most benchmark text, in characters, that is sent to every executor; more is refused.
BENCHMARK_CHARACTERS = 64_000_000
#: Hash buckets of words; dimensions of the latent space; passes that sharpen it.
BUCKETS, DIMENSIONS, PASSES = 1 << 16, 256, 2
#: Words of a window; the next one begins after half of them.
WINDOW = 64
#: Most pairs of a window and a piece that are compared at once.
CELLS = 20_000_000
#: For a closer look: least cosine between a window and a piece of a passage, and least length of
#: the window's vector along the piece's, as part of the latter. A window that holds the whole
#: piece reaches 1 here, whatever else it holds.
COSINE, REACH = 0.3, 0.45
#: Least part of a passage's words in order: by itself, and with its answer. The matching
#: words may stretch over this many times the passage's length.
COPIED, PARAPHRASED, STRETCH = 0.8, 0.5, 1.5
#: Without an answer of its own, a passage's answer is this part at its end.
ANSWER_PART = 0.25


class Passages(NamedTuple):
    """Benchmark passages as word hashes; passage i has ``words[first[i]:first[i + 1]]``, its answer begins at ``answer[i]``."""

    ids: list
    words: np.ndarray
    first: np.ndarray
    answer: np.ndarray


class Space(NamedTuple):
    """``row`` of each word bucket in ``basis``, which holds its weighted vector, and each piece's direction, length and passage."""

    row: np.ndarray
    basis: np.ndarray
    directions: np.ndarray
    lengths: np.ndarray
    passage: np.ndarray


def _hashed(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words without signs around them: their source, hashes and where each text's begin."""
    words = Words(column, lower=True)
    words.trim()
    full = words.ends > words.starts
    first = np.concatenate(([0], np.cumsum(full)))[words.first]
    words.starts, words.ends = words.starts[full], words.ends[full]
    return words, words.hashes(), first


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def read_passages(benchmark: DataFrame, item_id: str, text: str, answer: str | None) -> Passages:
    """All passages with a text, on the driver; refuses a benchmark above its size limit."""
    rows = benchmark.filter(F.col(text).isNotNull())
    size = rows.agg(F.sum(F.length(text))).first()[0] or 0
    if size > BENCHMARK_CHARACTERS:
        raise ValueError(f"the benchmark has {size} characters; {BENCHMARK_CHARACTERS} can be sent to all executors")
    rows = rows.select(item_id, text, *([answer] if answer else [])).toArrow().combine_chunks()
    column = rows[text].combine_chunks() if rows.num_rows else pa.array([], pa.string())
    _, hashes, first = _hashed(column)
    size = np.diff(first)
    begins = first[1:] - np.ceil(size * ANSWER_PART).astype(int)
    if answer:
        for i, value in enumerate(rows[answer].to_pylist()):
            wanted = _hashed(pa.array([value], pa.string()))[1]
            own = hashes[first[i]:first[i + 1]]
            for k in range(len(own) - len(wanted) + 1 if len(wanted) else 0):
                if (own[k:k + len(wanted)] == wanted).all():
                    begins[i] = first[i] + k
    return Passages(rows[item_id].to_pylist(), hashes, first, begins)


def passage_pieces(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and passage of each piece; passage i has the words from ``first[i]`` to ``first[i + 1]``.

    A passage that fits into a window is one piece. A longer one is covered by pieces of half
    a window: wherever a copy begins, some window of the document holds each of them whole.
    """
    half, size = WINDOW // 2, np.diff(first)
    count = np.where(size > WINDOW, -(-size // half), 1)
    of = np.repeat(np.arange(len(size)), count)
    place = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    length = np.where(size > WINDOW, half, size)[of]
    begin = first[of] + place * (size[of] - length) // np.maximum(count[of] - 1, 1)
    return begin, begin + length, of


def inverse_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """log(1 + documents / documents with a word of the bucket), over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1)
        for batch in text_slices(batches, text):
            _, hashes, first = _hashed(batch.column(text))
            doc = np.repeat(np.arange(batch.num_rows), np.diff(first))
            seen = np.unique(doc * BUCKETS + _bucket(hashes))
            total[:-1] += np.bincount(seen % BUCKETS, minlength=BUCKETS)
            total[-1] += batch.num_rows
        yield vector_rows("documents", total)

    found = added_vectors(docs.select(text).mapInArrow(count, "key string, block int, part binary"), BUCKETS + 1)
    counts = found.get("documents", np.zeros(BUCKETS + 1))
    return np.log(1 + (counts[-1] + 1) / (counts[:-1] + 1))


def latent_space(benchmark: DataFrame, text: str, passages: Passages, weights: np.ndarray,
                 dimensions: int = DIMENSIONS, seed: int = 7) -> Space:
    """Leading right singular vectors of the TF-IDF matrix of the passages' pieces.

    With A the matrix and Q a random basis, each pass sums A'(AQ) over the executors and
    makes the result orthonormal. Only buckets that occur in passages have a row in Q.
    """
    used = np.unique(_bucket(passages.words))
    row = np.full(BUCKETS, -1, dtype=np.int64)
    row[used] = np.arange(len(used))
    begins, ends, passage = passage_pieces(passages.first)
    size = max(1, min(dimensions, len(used), len(passage)))
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(used), size)))[0]
    for _ in range(PASSES + 1):
        shared = benchmark.sparkSession.sparkContext.broadcast(basis)

        def product(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            basis, total = shared.value, np.zeros(shared.value.shape)
            for batch in text_slices(batches, text):
                _, hashes, first = _hashed(batch.column(text))
                buckets = _bucket(hashes)
                for begin, end, _ in zip(*passage_pieces(first), strict=True):
                    own = buckets[begin:end]
                    vector = weights[own] / max(np.linalg.norm(weights[own]), 1e-9)
                    np.add.at(total, row[own], vector[:, None] * (vector @ basis[row[own]]))
            yield vector_rows("product", total)

        parts = benchmark.filter(F.col(text).isNotNull()).select(text).mapInArrow(
            product, "key string, block int, part binary")
        total = added_vectors(parts, basis.size).get("product", np.zeros(basis.size)).reshape(basis.shape)
        basis = np.linalg.qr(total + 1e-9 * basis)[0]
    buckets = _bucket(passages.words)
    vectors = (weights[buckets][:, None] * basis[row[buckets]])
    sums = np.concatenate((np.zeros((1, size)), np.cumsum(vectors, 0)))
    directions = sums[ends] - sums[begins]
    lengths = np.linalg.norm(directions, axis=1)
    return Space(row, (basis * weights[used][:, None]).astype(np.float32),
                 (directions / np.maximum(lengths, 1e-9)[:, None]).astype(np.float32), lengths.astype(np.float32), passage)


def candidate_windows(hashes: np.ndarray, first: np.ndarray, space: Space) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows close to a piece of a passage: text, first word, and passage, in this order and each once.

    A window is two neighbouring blocks of half its length; each block is folded in once.
    """
    half = WINDOW // 2
    blocks = -(-np.diff(first) // half)
    of = np.repeat(np.arange(len(blocks)), blocks)
    at = first[of] + half * (np.arange(len(of)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    row = space.row[_bucket(hashes)]
    known = row >= 0
    place = np.concatenate(([0], np.cumsum(known)))
    begin, stop, row = place[at], place[np.minimum(at + half, first[of + 1])], row[known]
    out = []
    together = max(1, min(2000, CELLS // len(space.lengths)))
    for low in range(0, len(of), together):
        some = np.arange(low, min(low + together + 1, len(of)))  # one more, as the last one's neighbour
        vectors = np.zeros((len(some) + 1, space.basis.shape[1]), np.float32)
        full = np.flatnonzero(stop[some] > begin[some])
        if not len(full):
            continue
        words = row[begin[some[0]]:stop[some[-1]]]
        vectors[full] = np.add.reduceat(space.basis[words], begin[some[full]] - begin[some[0]], axis=0)
        joined = np.append(of[some][1:] == of[some][:-1], False)
        vectors = vectors[:-1] + vectors[1:] * joined[:, None]
        along = vectors[:together] @ space.directions.T
        near = ((along >= COSINE * np.linalg.norm(vectors[:together], axis=1, keepdims=True))
                & (along >= REACH * space.lengths) & (along > 0))
        window, piece = np.nonzero(near)
        # Pieces stand in the order of their passages, so that equal pairs are neighbours.
        found = np.stack([of[some[window]], at[some[window]], space.passage[piece]])
        out.append(found[:, np.append(True, (found[:, 1:] != found[:, :-1]).any(0))[:found.shape[1]]])
    return tuple(np.concatenate(out, 1)) if out else (np.zeros(0, int),) * 3


def common_subsequence(one: list, other: list) -> int:
    """Length of the longest common subsequence, with a bit per word of ``one``."""
    places: dict = {}
    for i, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(one)) - 1
    state = full
    for word in other:
        match = state & places.get(word, 0)
        if match:
            state = ((state + match) | (state - match)) & full
    return len(one) - state.bit_count()


def matching_part(passage: np.ndarray, answer: int, text: np.ndarray) -> float:
    """Part of the passage that stands in ``text`` in order; 0 unless it is a copy or a paraphrase with the answer."""
    wanted, there = passage.tolist(), text.tolist()
    at = np.flatnonzero(np.isin(text, passage))
    if len(at) < PARAPHRASED * len(wanted):
        return 0.0
    length, best, where = int(STRETCH * len(wanted)) + 1, 0, 0
    for begin in range(int(at[0]), int(at[-1]) + 1, max(1, len(wanted) // 4)):
        common = common_subsequence(wanted, there[begin:begin + length])
        if common > best:
            best, where = common, begin
    part = best / len(wanted)
    if part >= COPIED:
        return part
    final = wanted[answer:]
    region = there[where:where + length + len(final)]
    has = final and any(region[k:k + len(final)] == final for k in range(len(region) - len(final) + 1))
    return part if part >= PARAPHRASED and has else 0.0


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", answer: str | None = None) -> DataFrame:
    """Benchmark passages that documents contain.

    Returns a row for each document and passage it holds: the id column, ``item_id`` and
    ``matched``, the part of the passage's words found in order. Words are compared as
    a-z without signs around them. ``answer`` names a column of ``benchmark`` with the part
    that a paraphrase must repeat; by default it is the last quarter of the passage. Null and
    empty texts and passages match nothing.
    """
    passages = read_passages(benchmark, item_id, item_text, answer)
    kinds = (docs.schema[doc_id].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString())
    schema = f"`{doc_id}` {kinds[0]}, item_id {kinds[1]}, matched double"
    if not len(passages.words):
        return docs.sparkSession.createDataFrame([], schema)
    space = latent_space(benchmark, item_text, passages, inverse_frequencies(docs, text))
    shared = docs.sparkSession.sparkContext.broadcast((passages, space))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, space = shared.value
        out = pa.schema([pa.field(doc_id, ids_type), pa.field("item_id", items_type), pa.field("matched", pa.float64())])
        for batch in text_slices(batches, text):
            _, hashes, first = _hashed(batch.column(text))
            best: dict[tuple[int, int], float] = {}
            looked: dict[tuple[int, int], int] = {}
            for of, at, item in zip(*(x.tolist() for x in candidate_windows(hashes, first, space)), strict=True):
                own = passages.words[passages.first[item]:passages.first[item + 1]]
                if not len(own) or best.get((of, item), 0) == 1:
                    continue
                # A long passage is close to many windows in a row. One look reaches far enough around
                # a window to serve all that begin within half the passage's length after it.
                reach = len(own)
                if len(own) > WINDOW:
                    if at <= looked.get((of, item), -len(own)) + len(own) // 2:
                        continue
                    looked[of, item], reach = at, 2 * len(own) + WINDOW
                around = hashes[max(first[of], at - reach):min(first[of + 1], at + WINDOW + reach)]
                part = matching_part(own, int(passages.answer[item] - passages.first[item]), around)
                if part > best.get((of, item), 0):
                    best[of, item] = part
            rows = pa.array([of for of, _ in best], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(doc_id).take(rows), pa.array([passages.ids[i] for _, i in best], items_type),
                 pa.array(list(best.values()), pa.float64())], schema=out)

    ids_type = docs.select(doc_id).limit(0).toArrow().schema[0].type
    items_type = benchmark.select(item_id).limit(0).toArrow().schema[0].type
    return docs.select(doc_id, text).mapInArrow(search, schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    leaks = saved(find_leaks(docs, benchmark, doc_id, text).select(F.col(doc_id).alias("_id")).distinct())
    return without_rows(docs, leaks.withColumn("kept", F.lit(False)), {"_id": docs[doc_id]})
