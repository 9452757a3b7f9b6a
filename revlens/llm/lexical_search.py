"""Documents ranked by the words they share with each item of a benchmark.

Documents are reduced to the terms that items have. Each task sorts the terms of its
documents by how many documents hold them, most first, and the documents by their terms:
documents that begin alike lie together and form the branches of a tree. For a branch,
the greatest count of each term and the least length factor give a score that no document
below it exceeds. The search goes down the tree, and leaves out a branch for every item
that already has enough better documents.

Scores weigh rare terms higher and long documents lower. They are whole numbers, so
results are the same however documents are dealt.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from revlens.llm.common import added_vectors, saved, text_slices, vector_rows
from revlens.llm.words import Words

#: Bytes that terms are made of: ASCII letters and digits, and all of other characters.
TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Characters of items searched for together; more are searched for in turn.
ITEM_CHARS = 16 << 20
#: Counts of terms in one tree; a task makes several for more documents.
TREE_SIZE = 4 << 20


class Items:
    """Terms of several items end to end, repeats included: numbers into a vocabulary."""

    def __init__(self, numbers: np.ndarray, terms: np.ndarray, sizes: np.ndarray):
        self.numbers, self.terms, self.sizes = numbers, terms, sizes
        self.starts = np.cumsum(sizes) - sizes

    def only(self, chosen: np.ndarray) -> Items:
        return Items(self.numbers[chosen], self.terms[np.repeat(chosen, self.sizes)], self.sizes[chosen])

    def scores(self, value: np.ndarray) -> np.ndarray:
        """Sum of the values of each item's terms."""
        return np.add.reduceat(value[self.terms], self.starts)


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``size`` (terms in the text), and the vocabulary's terms in it with their counts.

    ``vocabulary`` has the sorted hashes of its terms; ``terms`` and ``counts`` are packed 32-bit numbers.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = Words(batch["text"], lower=True, inside=TERM_BYTES)
            sizes, hashes = words.counts(), words.hashes()
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[place] == hashes)
            doc = np.repeat(np.arange(len(sizes)), sizes)[known]
            keys, counts = np.unique(doc * len(vocabulary) + place[known], return_counts=True)
            first = (np.searchsorted(keys, np.arange(len(sizes) + 1) * len(vocabulary)) * 4).astype(np.int32)
            packed = [pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(first), pa.py_buffer(x)])
                      for x in ((keys % len(vocabulary)).astype("<u4"), counts.astype("<u4"))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *packed],
                                             ["doc_id", "size", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, size long, terms binary, counts binary")


def documents_with(counted: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            for one in batch["terms"]:
                total[np.frombuffer(one.as_buffer(), "<u4")] += 1
        yield vector_rows("documents", total)

    found = added_vectors(counted.select("terms").mapInArrow(add, "key string, block int, part binary"), terms)
    return found.get("documents", np.zeros(terms)).astype(np.int64)


class DocumentTree:
    """Documents sorted by their terms, so that each branch of their prefix tree is a range of them.

    ``factors`` are the documents' length factors; ``weights`` the weight of each term.
    """

    def __init__(self, doc_ids: list, factors: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray],
                 weights: np.ndarray):
        keys = [t.astype(">u4").tobytes() for t in terms]
        order = sorted(range(len(keys)), key=keys.__getitem__)
        self.doc_ids, self.factors, self.weights = [doc_ids[i] for i in order], factors[order], weights
        self.first = np.concatenate(([0], np.cumsum([len(terms[i]) for i in order])))
        self.terms = np.concatenate([terms[i] for i in order]).astype(np.int64)
        self.counts = np.concatenate([counts[i] for i in order]).astype(np.int64)
        self.value = np.zeros(len(weights), np.int64)

    def bounds(self, begin: int, end: int, items: Items) -> np.ndarray:
        """Scores that no document of a branch exceeds; of a single document, its scores."""
        inside = slice(self.first[begin], self.first[end])
        terms, counts = self.terms[inside], self.counts[inside]
        if end - begin > 1:
            most = np.zeros(len(self.weights), np.int64)
            np.maximum.at(most, terms, counts)
            terms = np.flatnonzero(most)
            counts = most[terms]
        least = self.factors[begin:end].min()
        self.value[terms] = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * least))
        out = items.scores(self.value)
        self.value[terms] = 0
        return out

    def branches(self, begin: int, end: int, depth: int) -> tuple[np.ndarray, int]:
        """Where the branches of a range begin and end, and how many terms its documents share."""
        one, last = (self.terms[self.first[i] + depth:self.first[i + 1]] for i in (begin, end - 1))
        both = min(len(one), len(last))
        apart = np.flatnonzero(one[:both] != last[:both])
        depth += int(apart[0]) if len(apart) else both
        at = self.first[begin:end] + depth
        over = at >= self.first[begin + 1:end + 1]
        # A document that ends here is a branch of its own.
        following = np.where(over, -1 - np.arange(end - begin), self.terms[np.minimum(at, len(self.terms) - 1)])
        cuts = np.flatnonzero(np.diff(following)) + 1
        return np.concatenate(([begin], begin + cuts, [end])), depth

    def search(self, items: Items, best: list[list], least: np.ndarray, n: int) -> None:
        """Put the best ``n`` documents of each item into its heap of ``best``.

        ``least`` is the score below which an item needs no document.
        """
        ways = [(0, len(self.doc_ids), 0, items)]
        while ways:
            begin, end, depth, items = ways.pop()
            bounds = self.bounds(begin, end, items)
            open_ = bounds >= least[items.numbers]
            if not open_.any():
                continue
            if end - begin == 1:
                doc = self.doc_ids[begin]
                for number, score in zip(items.numbers[open_].tolist(), bounds[open_].tolist(), strict=True):
                    # Of equal scores the lower id is better; a document without id comes last.
                    entry = (score, -math.inf if doc is None else -doc)
                    if len(best[number]) < n:
                        heapq.heappush(best[number], entry)
                    else:
                        heapq.heappushpop(best[number], entry)
                    if len(best[number]) == n:
                        least[number] = best[number][0][0]
                continue
            items = items if open_.all() else items.only(open_)
            edges, depth = self.branches(begin, end, depth)
            ways += [(a, b, depth, items) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]


def _ranked(docs: DataFrame, items: list, kind: T.DataType, n: int) -> DataFrame | None:
    """Best documents of some items, each (``item_id``, ``text``); None if the items have no terms."""
    words = Words(pa.array([x["text"] for x in items], pa.string()), lower=True, inside=TERM_BYTES)
    vocabulary, terms = np.unique(words.hashes(), return_inverse=True)
    if not len(vocabulary):
        return None
    sizes = words.counts()
    asked = Items(np.flatnonzero(sizes), terms, sizes[sizes > 0])
    counted = saved(term_counts(docs, vocabulary))
    filled, total = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = documents_with(counted, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * d + 1))) for d in holding.tolist()], np.int64)
    # Terms are numbered anew, those in most documents first.
    order = np.argsort(-holding, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    asked, weights = Items(asked.numbers, rank[asked.terms], asked.sizes), weights[order]
    ids = [x["item_id"] for x in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = [[] for _ in ids], np.ones(len(ids), np.int64)

        def look(rows: pa.RecordBatch) -> None:
            lists = []
            for one, other in zip(rows["terms"], rows["counts"], strict=True):
                found = rank[np.frombuffer(one.as_buffer(), "<u4")]
                by_rank = np.argsort(found)
                lists.append((found[by_rank], np.frombuffer(other.as_buffer(), "<u4")[by_rank]))
            factors = np.array([25 + 75 * size * filled // total for size in rows["size"].to_pylist()], np.int64)
            DocumentTree(rows["doc_id"].to_pylist(), factors, *zip(*lists, strict=True), weights).search(asked, best, least, n)

        for batch in batches:
            batch = batch.filter(pa.array([one.as_buffer().size > 0 for one in batch["terms"]], pa.bool_()))
            size, begin = 0, 0
            for i, one in enumerate(batch["terms"]):
                size += one.as_buffer().size // 4
                if size >= TREE_SIZE or i == batch.num_rows - 1:
                    look(batch.slice(begin, i + 1 - begin))
                    size, begin = 0, i + 1
        rows = [(i, ids[i], None if doc == -math.inf else -doc, score) for i, heap in enumerate(best) for score, doc in heap]
        if rows:
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("number", "item_id", "doc_id", "score"), row, strict=True)) for row in rows], schema=arrow)

    schema = T.StructType([T.StructField("number", T.IntegerType()), T.StructField("item_id", kind),
                           T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    arrow = to_arrow_schema(schema)
    by_score = Window.partitionBy("number").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    found = counted.mapInArrow(search, schema).withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= n)
    return found.select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring documents of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    not read. Terms are runs of letters, digits and non-ASCII characters of the whole text, A-Z in
    lower case. A null or empty text has none: such a document is never found, such an item
    finds nothing. Only scores above 0 count; of equal scores the lower ``doc_id`` comes first, and
    documents without one last. Repeated documents and repeated items each count as given.
    """
    items = items.select("item_id", "text")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = items.schema["item_id"].dataType
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // ITEM_CHARS
    out = docs.sparkSession.createDataFrame([], T.StructType([
        T.StructField("item_id", kind), T.StructField("rank", T.IntegerType()),
        T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())]))
    for part in range(parts):
        some = _ranked(docs, items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect(), kind, n)
        out = out if some is None else out.unionByName(some)
    return out
