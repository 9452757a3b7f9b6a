"""Exact token counts at every prefix of a text.

A tokenizer that never joins characters across white space splits a text word by
word. So the count of a prefix follows from the count of the prefix one word
shorter: add the tokens of the last word. Each distinct word of a batch is encoded
once. The stored counts answer how many tokens a truncated text has, or how much
of a text fits a budget, without encoding it again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.common import arrays_of, text_slices
from revlens.llm.words import Words

#: Words handed to the tokenizer library in one text.
WORDS_PER_CALL = 2048
#: Distinct words whose counts a worker process remembers (12 bytes each).
REMEMBERED = 8_000_000


class WordTokens:
    """Token counts of words, without begin, end or padding tokens; remembers words it has seen."""

    def __init__(self, contents: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(contents)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.hashes, self.tokens = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def encode(self, words: list[str]) -> np.ndarray:
        """Tokens of each word. Words are encoded many at a time, a space between them."""
        out = []
        for i in range(0, len(words), WORDS_PER_CALL):
            some = words[i:i + WORDS_PER_CALL]
            ends = np.cumsum([len(w) + 1 for w in some])
            coded = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.array(coded.offsets, dtype=np.int64).reshape(-1, 2)[:, 0]
            out.append(np.diff(np.searchsorted(np.sort(begins), ends), prepend=0))
        return np.concatenate(out or [np.zeros(0)]).astype(np.int32)

    def count(self, words: Words) -> np.ndarray:
        """Tokens of each word of a column of texts."""
        distinct, at, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), dtype=bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(place, len(self.hashes) - 1)] != distinct
        tokens = np.zeros(len(distinct), np.int32)
        tokens[~new] = self.tokens[place[~new]]
        tokens[new] = self.encode([words.word(i) for i in at[new]])
        if len(self.hashes) + new.sum() > REMEMBERED:
            self.hashes, self.tokens = distinct, tokens
        else:
            self.hashes = np.insert(self.hashes, place[new], distinct[new])
            self.tokens = np.insert(self.tokens, place[new], tokens[new])
        return tokens[which]


@lru_cache(maxsize=2)
def word_tokens(contents: str) -> WordTokens:
    """The counter for a tokenizer file's contents, one per worker process."""
    return WordTokens(contents)


def prefix_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text",
                        prefix: str = "prefix_tokens") -> DataFrame:
    """Add the token count of each prefix that ends with a word.

    ``prefix`` is an array with one count per word of the text (words as split by
    ASCII white space); its last value is the count of the whole text. It is empty
    for null, empty and blank texts, and replaces a column of that name.

    ``tokenizer_path`` is a file of the ``tokenizers`` library whose pre-tokenizer
    drops white space; another kind is refused. The driver reads it once.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        contents = file.read()
    if len(word_tokens(contents).tokenizer.encode(" \n a \t", add_special_tokens=False)) != 1:
        raise ValueError(f"{os.path.basename(tokenizer_path)} gives tokens to white space")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            words = Words(batch.column(text))
            running = np.concatenate(([0], np.cumsum(word_tokens(contents).count(words), dtype=np.int64)))
            first = words.first
            counts = (running[1:] - np.repeat(running[first[:-1]], np.diff(first))).astype(np.int32)
            names = [n for n in batch.schema.names if n != prefix]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], arrays_of(counts, first)], [*names, prefix])

    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != prefix])
    counts = T.StructField(prefix, T.ArrayType(T.IntegerType()))
    return kept.mapInArrow(count, T.StructType([*kept.schema.fields, counts]))


def total_tokens(prefix: Column) -> Column:
    """Tokens of the whole text, from its prefix counts."""
    return F.when(F.size(prefix) > 0, F.element_at(prefix, -1)).otherwise(0).cast("long")


def words_within(prefix: Column, budget: int) -> Column:
    """Words at the start of the text that fit ``budget`` tokens."""
    return F.size(F.filter(prefix, lambda tokens: tokens <= budget))


def tokens_at_cut(tokenizer_path: str, text: str, prefix_tokens: list[int], cut: int) -> int:
    """Tokens of ``text[:cut]``: the stored count up to the last whole word, and the tokens of the rest."""
    with open(tokenizer_path, encoding="utf-8") as file:
        counter = word_tokens(file.read())
    words = Words(pa.array([text[:cut]]))
    if not len(words):
        return 0
    before = prefix_tokens[len(words) - 2] if len(words) > 1 else 0
    return int(before + counter.encode([words.word(len(words) - 1)])[0])
