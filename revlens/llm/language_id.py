"""Language of a text and of its parts.

The letters of a word tell its script, and the script narrows the languages that
come into question. Each word is then scored for those languages by its letter
sequences, and the Viterbi algorithm labels the words of a text: changing the
language between two words costs a penalty, so a single odd word does not
interrupt a passage, while a longer one in another language gets its own span.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.common import added_vectors, arrays_of, text_slices, vector_rows
from revlens.llm.words import Words

#: First code point of each run of scripts; "" stands for none of those told apart.
SCRIPTS = [
    (0x0000, ""), (0x0041, "latin"), (0x005B, ""), (0x0061, "latin"), (0x007B, ""), (0x00AA, "latin"),
    (0x0250, "latin"), (0x02B0, ""), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0700, "other"), (0x0900, "devanagari"), (0x0980, "bengali"),
    (0x0A00, "other"), (0x0B80, "tamil"), (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, ""), (0x2C00, "other"), (0x2E00, ""), (0x3040, "kana"), (0x3100, "han"), (0x3130, "hangul"),
    (0x3190, ""), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD800, ""), (0xF900, "han"),
    (0xFB00, "other"), (0xFF00, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0xFFE0, ""), (0x10000, "other"), (0x1F000, ""), (0x20000, "han"), (0xE0000, ""),
]
_STARTS = np.array([start for start, _ in SCRIPTS])
_NAMES = ["", *sorted({name for _, name in SCRIPTS if name})]
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])


@lru_cache(maxsize=1)
def letter_scripts() -> np.ndarray:
    """Script of every code point that Unicode counts as a letter; 0 for all others."""
    letters = np.fromiter((unicodedata.category(chr(i))[0] == "L" for i in range(0x110000)), bool, 0x110000)
    script = _SCRIPT[np.searchsorted(_STARTS, np.arange(0x110000), "right") - 1]
    return np.where(letters, np.where(script > 0, script, _NAMES.index("other")), 0).astype(np.uint8)


#: Hash buckets of three-byte letter sequences, and the sequences added to each count.
BUCKETS, SMOOTHING = 1 << 16, 0.5
#: A script comes into question for a language that writes at least this share of its words in it.
SCRIPT_SHARE = 0.001
#: What a change of language between two words costs, in natural log units.
SWITCH_PENALTY = 12.0


class _Letters:
    """Scripts and letter sequences of the distinct words of a piece of text."""

    def __init__(self, words: Words):
        _, at, self.which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        starts, ends = words.starts[at], words.ends[at]
        size = ends - starts + 2
        self.first = np.concatenate(([0], np.cumsum(size)))
        place = np.arange(self.first[-1]) - np.repeat(self.first[:-1], size)
        inside = (place > 0) & (place < np.repeat(size - 1, size))
        raw = np.frombuffer(words.data, np.uint8)
        padded = np.full(self.first[-1] + 4, 32, np.uint8)
        padded[:-4][inside] = raw[(np.repeat(starts, size) + place - 1)[inside]]
        self.padded = padded
        b = padded.astype(np.uint32)
        # Code points by the length that the lead byte announces; other bytes are marked as no letter.
        point = b[:-4].copy()
        for lead, mask, more in ((0xC0, 0x1F, 1), (0xE0, 0x0F, 2), (0xF0, 0x07, 3)):
            rows = np.flatnonzero(b[:-4] >= lead)
            value = b[rows] & mask
            for k in range(1, more + 1):
                value = (value << 6) | (b[rows + k] & 0x3F)
            point[rows] = value
        script = letter_scripts()[np.minimum(point, 0x10FFFF)]
        script[(b[:-4] >= 0x80) & (b[:-4] < 0xC0)] = 0
        self.script = np.maximum.reduceat(script, self.first[:-1]) if len(at) else np.zeros(0, int)
        grams = (b[:-2] | (b[1:-1] << 8) | (b[2:] << 16)) * np.uint32(0x9E3779B1) >> np.uint32(16)
        rows = np.flatnonzero(place < np.repeat(size - 2, size))
        self.gram, self.gram_word = grams[rows].astype(np.int64), np.repeat(np.arange(len(at)), size)[rows]


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Counts of letter sequences, then of words by script, for each value of ``lang``.

    Covers all rows whose ``lang`` and ``text`` are not null. The model has a fixed size per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, text):
            words = Words(batch.column(text), lower=True)
            letters = _Letters(words)
            names = np.repeat(np.array(batch.column(lang).to_pylist(), dtype=object), words.counts())
            for name in set(batch.column(lang).to_pylist()):
                seen = np.bincount(letters.which[names == name], minlength=len(letters.script)).astype(float)
                seen[letters.script == 0] = 0
                counts = np.bincount(letters.gram, seen[letters.gram_word], BUCKETS)
                scripts = np.bincount(letters.script, seen, len(_NAMES))
                totals[name] = totals.get(name, 0) + np.concatenate((counts, scripts))
        for name, values in totals.items():
            yield vector_rows(name, values)

    rows = docs.select(lang, text).filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    return added_vectors(rows.mapInArrow(count, "key string, block int, part binary"), BUCKETS + len(_NAMES))


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """State of each word on the best path through its text.

    ``scores`` has a row per word and a column per state; text i has the rows from
    ``first[i]`` to ``first[i + 1]``. A change of state costs ``penalty``.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begins, counts = first[:-1][order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(1, longest + 1), "right")
    total = np.zeros((len(counts), scores.shape[1]), scores.dtype)
    switched = np.zeros(scores.shape, dtype=bool)
    best = np.zeros(len(scores), dtype=np.int16)
    for t in range(longest):
        n = active[t]
        rows, so_far = begins[:n] + t, total[:n]
        if t:
            top = so_far.argmax(1)
            best[rows - 1] = top
            highest = so_far[np.arange(n), top][:, None] - penalty
            switched[rows] = so_far < highest
            np.maximum(so_far, highest, out=so_far)
        so_far += scores[rows]
    path = np.zeros(len(scores), dtype=np.int16)
    state = total.argmax(1).astype(np.int16)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        rows = begins[:n] + t
        path[rows] = state[:n]
        if t:
            state[:n] = np.where(switched[rows, state[:n]], best[rows - 1], state[:n])
    return path


def identify_languages(docs: DataFrame, model: dict[str, np.ndarray], text: str = "text",
                       penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to each row.

    ``lang_spans`` lists (start, end, lang) in characters, end exclusive, in order.
    ``lang_pred`` is the language of most words that have letters, and ``score``
    their share. A null text, or one without letters, is ``und`` with score 0 and no
    spans, as is every text when the model knows no language. Input columns with
    the names of the new ones are replaced.
    """
    names = sorted(model)
    new = ["lang_pred", "score", "lang_spans"]
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in new])
    spans = "array<struct<start:int,end:int,lang:string>>"
    if not names:
        return kept.select("*", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast(spans).alias("lang_spans"))
    table = np.array([model[name] for name in names])
    grams = table[:, :BUCKETS] + SMOOTHING
    logs = np.log(grams / grams.sum(1, keepdims=True)).T.astype(np.float32)
    scripts = table[:, BUCKETS:]
    allowed = (scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)).T
    allowed |= ~allowed.any(1, keepdims=True)
    shared = docs.sparkSession.sparkContext.broadcast((logs, allowed))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, allowed = shared.value
        for batch in text_slices(batches, text):
            kept = [n for n in batch.schema.names if n not in new]
            words = Words(batch.column(text), lower=True)
            letters = _Letters(words)
            scores = np.stack([np.bincount(letters.gram_word, logs[letters.gram, k], len(letters.script))
                               for k in range(len(names))], 1)
            scores = np.where(allowed[letters.script], scores, scores.min(1, initial=0, keepdims=True) - penalty)
            scores[letters.script == 0] = 0
            lettered = letters.script[letters.which] > 0
            path = best_path(scores[letters.which].astype(np.float32), words.first, penalty)
            of = np.repeat(np.arange(batch.num_rows), words.counts())
            votes = np.bincount(of[lettered] * len(names) + path[lettered],
                                minlength=batch.num_rows * len(names)).reshape(-1, len(names))
            total = votes.sum(1)
            winner = np.where(total > 0, votes.argmax(1), len(names))
            # A span ends where the next word with letters has another language or text.
            at = np.flatnonzero(lettered)
            state = path[at]
            opens = np.ones(len(at), dtype=bool)
            opens[1:] = (state[1:] != state[:-1]) | (of[at][1:] != of[at][:-1])
            begin, end = at[opens], at[np.append(np.flatnonzero(opens)[1:], len(at)) - 1] if len(at) else at
            chars = words.characters()
            origin = chars[words.offsets[of[begin]]]
            found = pa.StructArray.from_arrays(
                [pa.array((chars[words.starts[begin]] - origin).astype(np.int32)),
                 pa.array((chars[words.ends[end]] - origin).astype(np.int32)),
                 pa.array([names[k] for k in state[opens]], pa.string())], ["start", "end", "lang"])
            lists = arrays_of(found, np.searchsorted(of[begin], np.arange(batch.num_rows + 1)))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in kept], pa.array([[*names, "und"][k] for k in winner], pa.string()),
                 pa.array(votes.max(1) / np.maximum(total, 1)), lists], [*kept, *new])

    extra = kept.sparkSession.createDataFrame([], f"lang_pred string, score double, lang_spans {spans}").schema
    return kept.mapInArrow(label, type(extra)([*kept.schema.fields, *extra.fields]))
