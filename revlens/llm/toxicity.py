"""Toxic spans and documents, by a conditional random field.

Labels say whether a whole document is toxic. Words, and beginnings of words, that occur
in far more toxic than other documents give its tokens their labels, and a linear-chain
conditional random field learns from these: how much each feature speaks for toxic
language, and how toxic words follow each other. Forward-backward marginals then tell for
each token how likely it is toxic. They mark the offending spans and, summed up, give the
score of the document.

Only tokens with a learned feature differ from the others, so a chain holds these tokens
and the distances between them; transitions over a distance are powers of the one-step
transitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import arrays_of, saved, text_slices
from revlens.llm.words import Words, hash_spans

#: Most labelled documents that the model learns from; it takes those with the lowest hash.
LABELLED_ROWS = 60_000
#: Lengths in bytes of the word beginnings that serve as features.
STEMS = (4, 5, 6)
#: How surely a feature must go with toxic documents (likelihood ratio statistic), and the
#: least ratio between its shares in toxic and other documents.
EVIDENCE, RATIO = 25.0, 5.0
#: Distances between tokens count up to this number of words.
FARTHEST = 32


class ToxicityModel(NamedTuple):
    """``features`` are sorted hashes with their ``weights``; ``steps[g]`` are transitions over g words."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    steps: np.ndarray
    document: np.ndarray


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Features of the distinct words (a row each: the word and its beginnings, 0 if none), and each word's row."""
    _, at, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
    starts, ends = words.starts[at], words.ends[at]
    columns = [np.where(ends > starts, hash_spans(words.data, starts, ends), np.uint64(0))]
    for size in STEMS:
        stem = hash_spans(words.data, starts, np.minimum(ends, starts + size)) ^ np.uint64(size)
        columns.append(np.where(ends - starts > size, stem, np.uint64(0)))
    return np.stack(columns, 1), which


def feature_counts(labelled: DataFrame, text: str) -> DataFrame:
    """``feature``, and the toxic and other documents that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, 16 << 20):
            words = Words(batch.column(text), lower=True)
            words.trim()
            rows, which = word_features(words)
            doc = np.repeat(np.arange(batch.num_rows), words.counts())
            pairs = np.unique(doc * len(rows) + which)
            names, flat = np.unique(rows, return_inverse=True)
            flat = flat.reshape(rows.shape)
            pairs = np.unique((pairs // max(len(rows), 1))[:, None] * len(names) + flat[pairs % max(len(rows), 1)])
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[pairs // max(len(names), 1)] == 1
            has = pairs % max(len(names), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), pa.array(np.bincount(has[toxic], minlength=len(names))),
                 pa.array(np.bincount(has[~toxic], minlength=len(names)))], ["feature", "toxic", "other"])

    parts = labelled.select(text, "toxic").mapInArrow(count, "feature bigint, toxic bigint, other bigint")
    return parts.filter("feature <> 0").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


class Chains(NamedTuple):
    """Tokens with learned features: their features, distance to the token before, word number; text i has those from first[i]."""

    found: np.ndarray
    gaps: np.ndarray
    at: np.ndarray
    first: np.ndarray


def chains(words: Words, features: np.ndarray) -> Chains:
    """The tokens of each text that have a learned feature. ``found`` has indexes of features, or their number for none."""
    rows, which = word_features(words)
    place = np.minimum(np.searchsorted(features, rows), max(len(features) - 1, 0))
    found = np.where(features[place] == rows, place, len(features)) if len(features) else np.zeros(rows.shape, int)
    at = np.flatnonzero((found < len(features)).any(1)[which])
    first = np.searchsorted(at, words.first)
    gaps = np.diff(at, prepend=0)
    gaps[first[:-1][first[:-1] < len(at)]] = FARTHEST
    return Chains(found[which[at]], np.clip(gaps, 1, FARTHEST), at, first)


def marginals(odds: np.ndarray, gaps: np.ndarray, first: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Probability that each token is toxic, by the forward-backward algorithm.

    ``odds`` are log odds of the tokens by themselves; ``steps[g, a, b]`` is the transition
    from state a to b over g words. All texts advance together.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begins, counts = first[:-1][order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(1, longest + 1), "right")
    emit = np.stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))], 1)
    forward, backward = np.ones_like(emit), np.ones_like(emit)
    for t in range(longest):
        rows = begins[:active[t]] + t
        before = forward[rows - 1] if t else np.tile([1.0, 0.0], (len(rows), 1))
        now = np.einsum("na,nab->nb", before, steps[gaps[rows]]) * emit[rows]
        forward[rows] = now / now.sum(1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        rows = begins[:active[t + 1]] + t
        now = np.einsum("nab,nb->na", steps[gaps[rows + 1]], emit[rows + 1] * backward[rows + 1])
        backward[rows] = now / now.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1)


def _document_inputs(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What the document score depends on: sum and maximum of the marginals."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    total, top = np.bincount(rows, toxic, len(first) - 1), np.zeros(len(first) - 1)
    np.maximum.at(top, rows, toxic)
    return np.stack([np.ones(len(top)), np.log1p(total), top], 1)


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   labelled_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Train on the documents that ``labels`` (the id column and ``toxic``, 0 or 1) covers.

    ``labelled_rows`` bounds the labels used, those with the lowest hash of the id, and so
    the data that the driver sees. Without labels the model finds nothing toxic.
    """
    sample = labels.filter(F.col("toxic").isNotNull() & F.col(doc_id).isNotNull()).groupBy(doc_id).agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64(doc_id), doc_id).limit(labelled_rows)
    sample = saved(sample.select(F.col(doc_id).alias("_id"), "toxic"))
    labelled = (docs.select(F.col(doc_id), F.col(text)).join(F.broadcast(sample), F.col(doc_id) == F.col("_id"))
                .select(text, "toxic"))
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = size.get(1, 0), size.get(0, 0)
    share = toxic / max(toxic + other, 1)
    none = np.eye(2)[None].repeat(FARTHEST + 1, 0)
    start = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, none, np.array([np.log((toxic + 1) / (other + 1)), 0, 0]))
    if not toxic or not other:
        return start._replace(document=np.array([10.0 if toxic else -10.0, 0, 0]))

    t, o = F.col("toxic").cast("double"), F.col("other").cast("double")
    evidence = 2 * (t * F.log(t / ((t + o) * share)) + F.when(o > 0, o * F.log(o / ((t + o) * (1 - share)))).otherwise(0))
    clear = (t > 0) & (evidence >= EVIDENCE) & (t * other >= RATIO * o * toxic)
    features = np.array([r[0] for r in feature_counts(labelled, text).filter(clear).select("feature").collect()],
                        dtype=np.int64).view(np.uint64)
    features.sort()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, 16 << 20):
            words = Words(batch.column(text), lower=True)
            words.trim()
            found = chains(words, features)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").cast(pa.int32()), arrays_of(found.found.astype(np.int32).ravel(), found.first * found.found.shape[1]),
                 arrays_of(found.gaps.astype(np.int32), found.first),
                 pa.array(words.counts().astype(np.int64))], ["toxic", "found", "gaps", "words"])

    rows = labelled.mapInArrow(gather, "toxic int, found array<int>, gaps array<int>, words bigint").toArrow()
    rows = rows.combine_chunks()
    first = np.concatenate(([0], np.cumsum(pc.list_value_length(rows["gaps"]).to_numpy()))).astype(np.int64)
    gaps = pc.list_flatten(rows["gaps"]).to_numpy()
    found = pc.list_flatten(rows["found"]).to_numpy().reshape(-1, 1 + len(STEMS))
    label = rows["toxic"].to_numpy()
    clean_words = int(rows["words"].to_numpy()[label == 0].sum())
    return _fit(start._replace(features=features), Chains(found, gaps, gaps, first), label, clean_words)


def learned_steps(before: np.ndarray, state: np.ndarray, gaps: np.ndarray, clean_words: int = 0,
                  rounds: int = 30) -> np.ndarray:
    """Transitions over 0 to ``FARTHEST`` words, from the states of tokens and of those ``gaps`` words before them.

    ``clean_words`` more words are known to follow a clean word and to be clean.
    The words between tokens have no known state. Expectation maximisation counts the steps from word to
    word that are expected between each two tokens, and takes their shares as the new one-step
    transitions. Every kind of step counts once more than seen, so that none becomes impossible.
    """
    seen = np.zeros((FARTHEST + 1, 2, 2))
    np.add.at(seen, (gaps, before, state), 1)
    one = np.array([[0.99, 0.01], [0.01, 0.99]])
    for _ in range(rounds):
        steps = np.stack([np.linalg.matrix_power(one, g) for g in range(FARTHEST + 1)])
        counts = np.array([[1.0 + clean_words, 1], [1, 1]])
        for gap in np.flatnonzero(seen.any((1, 2))).tolist():
            # From a to i in the first steps, from i to j in one, and from j to b in the rest.
            counts += one * np.einsum("ab,kai,kjb->ij", seen[gap] / steps[gap], steps[:gap], steps[:gap][::-1])
        one = counts / counts.sum(1, keepdims=True)
    return np.stack([np.linalg.matrix_power(one, g) for g in range(FARTHEST + 1)])


def _fit(model: ToxicityModel, data: Chains, label: np.ndarray, clean_words: int, rounds: int = 200) -> ToxicityModel:
    """Fit transitions to the labelled tokens, weights by gradient ascent, then the document score."""
    state = np.repeat(label, np.diff(data.first)).astype(int)
    before = np.concatenate(([0], state[:-1]))[:len(state)]
    before[data.first[:-1][np.diff(data.first) > 0]] = 0
    toxic = state == 1
    steps, token = learned_steps(before[toxic], state[toxic], data.gaps[toxic], clean_words), state.astype(float)
    weights, bias = np.zeros(len(model.features) + 1), 0.0
    speed = np.zeros(len(weights) + 1)
    for _ in range(rounds):
        toxic = marginals(weights[data.found].sum(1) + bias, data.gaps, data.first, steps)
        error = token - toxic
        slope = np.bincount(data.found.ravel(), np.repeat(error, data.found.shape[1]), len(weights)) - 0.1 * weights
        slope[-1] = 0
        slope = np.append(slope, error.sum() - 0.1 * bias)
        speed += slope**2
        move = slope / np.sqrt(speed + 1e-9) * 0.5
        weights, bias = weights + move[:-1], bias + move[-1]
    toxic = marginals(weights[data.found].sum(1) + bias, data.gaps, data.first, steps)
    inputs, document = _document_inputs(toxic, data.first), model.document
    for _ in range(50):
        guess = 1 / (1 + np.exp(-inputs @ document))
        curve = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + 0.01 * np.eye(3)
        document = document + np.clip(np.linalg.solve(curve, inputs.T @ (label - guess) - 0.01 * document), -2, 2)
    return ToxicityModel(model.features, weights, float(bias), steps, document)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_spans`` to each row.

    ``toxic_spans`` lists (start, end) in characters, end exclusive, of words that are
    toxic rather than not; neighbouring ones are joined. Null and empty texts have no span and the
    score of a text without any learned feature. Input columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    new = ["score", "toxic_spans"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_slices(batches, text, 8 << 20):
            words = Words(batch.column(text), lower=True)
            words.trim()
            found = chains(words, model.features)
            odds = model.weights[found.found].sum(1) + model.bias if len(found.at) else np.zeros(0)
            toxic = marginals(odds, found.gaps, found.first, model.steps)
            scores = 1 / (1 + np.exp(-_document_inputs(toxic, found.first) @ model.document))
            hit = np.flatnonzero(toxic >= 0.5)
            of = np.searchsorted(found.first, hit, "right") - 1
            opens = np.ones(len(hit), dtype=bool)
            opens[1:] = (np.diff(found.at[hit]) > 1) | (of[1:] != of[:-1])
            last = np.append(np.flatnonzero(opens)[1:], len(hit))[:opens.sum()] - 1
            chars = words.characters()
            origin = chars[words.offsets[of[opens]]]
            spans = pa.StructArray.from_arrays(
                [pa.array((chars[words.starts[found.at[hit[opens]]]] - origin).astype(np.int32)),
                 pa.array((chars[words.ends[found.at[hit[last]]]] - origin).astype(np.int32))], ["start", "end"])
            lists = arrays_of(spans, np.searchsorted(of[opens], np.arange(batch.num_rows + 1)))
            kept = [n for n in batch.schema.names if n not in new]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], pa.array(scores), lists], [*kept, *new])

    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in new])
    extra = kept.sparkSession.createDataFrame([], "score double, toxic_spans array<struct<start:int,end:int>>").schema
    return kept.mapInArrow(score, type(extra)([*kept.schema.fields, *extra.fields]))
