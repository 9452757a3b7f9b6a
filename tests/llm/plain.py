"""Rows made up for the tests of corpus operators."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, size int, code string, error string, rank string, score string, ids string, start string"


def sentences(seed: int, count: int, words: int = 40) -> list[str]:
    pick = random.Random(seed)
    names = ["".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 8))) for _ in range(400)]
    return [" ".join(pick.choice(names) for _ in range(words)) for _ in range(count)]


def odd_documents(spark):
    """Null, empty, very long, equal and repeated texts, with columns whose names operators use themselves."""
    texts = [None, "", " \n\t ", "One", "one", "ONE ", "Ünï çødé 漢字 text", "a" * 70_000, "word " * 30_000, "####### 12,5",
             "<|endoftext|> <|startoftext|>x", *sentences(1, 30), *sentences(1, 2)]
    rows = [(i, text, 1, "x", "y", "z", "s", "i", "b") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[12], rows[12], (None, "no id " * 9, 1, *"xyzsib")], DOCUMENTS).repartition(5)
