"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from revlens.llm import lexical_search
from tests.llm.plain import odd_documents, sentences

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def plain_ranking(docs, items, n):
    found = [(doc, Counter(terms(text))) for doc, text in docs]
    filled = sum(bool(c) for _, c in found)
    total = sum(c.total() for _, c in found)
    holding = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in found:
            factor = 25 + 75 * c.total() * filled // total
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * factor)) for t in terms(text) if t in c)
            if score:
                scores.append((-score, doc is None, doc))
        ranked = sorted(scores)[:n]
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(ranked, 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("tree_size", [1, lexical_search.TREE_SIZE])
def test_best_documents_match_plain_scoring(spark, monkeypatch, tree_size):
    monkeypatch.setattr(lexical_search, "TREE_SIZE", tree_size)
    docs = odd_documents(spark)
    items = [(1, sentences(1, 1)[0]), (2, "One one TEXT 漢字"), (3, None), (4, "no such thing"), (5, " .,- "), (5, "word id"),
             (6, " ".join(sentences(1, 12)[11].split()[:6]))]
    out = lexical_search.rank_documents(docs, spark.createDataFrame(items, "item_id int, text string"), n=4)
    plain = plain_ranking([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], items, 4)
    assert sorted(map(tuple, out.collect()), key=repr) == plain


def test_items_searched_in_turn_give_the_same(spark, monkeypatch):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(f"i{i}", s) for i, s in enumerate(sentences(1, 9))], "item_id string, text string")
    once = sorted(map(tuple, lexical_search.rank_documents(docs, items).collect()))
    monkeypatch.setattr(lexical_search, "ITEM_CHARS", 600)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, items).collect())) == once


def test_empty_tables(spark):
    docs, items = odd_documents(spark), spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def test_branches_without_better_documents_are_left_out(monkeypatch):
    """Of documents with the same terms, all but the best lie in branches that are never opened."""
    import numpy as np

    visited = []
    bounds = lexical_search.DocumentTree.bounds
    monkeypatch.setattr(lexical_search.DocumentTree, "bounds",
                        lambda self, a, b, items: visited.append(b - a) or bounds(self, a, b, items))
    terms = [np.array([0, 1 + i % 50, 60 + i]) for i in range(1000)]
    tree = lexical_search.DocumentTree(list(range(1000)), np.full(1000, 100), terms, [np.ones(3, int)] * 1000,
                                       np.array([1] * 51 + [0] * 1100))
    best, least = [[]], np.ones(1, np.int64)
    tree.search(lexical_search.Items(np.array([0]), np.array([0, 50]), np.array([2])), best, least, 5)
    assert sorted(-doc for _, doc in best[0]) == [49, 99, 149, 199, 249]
    assert visited.count(1) <= 25
