"""Vector codes against the same rounds worked out on one machine."""

from __future__ import annotations

import numpy as np
import pytest

from revlens.llm import vector_codes

ROWS = "vec_id long, embedding array<float>, code string, label int"


def plain(ids, vectors, entries, rounds=4):
    """Codes and errors by vector id."""
    order = np.argsort(ids, kind="stable")
    parts = np.floor(np.array(vectors, np.float64)[order] * 1024).astype(np.int64).reshape(len(ids), 4, -1)
    books = parts[:entries].copy()

    def look_up(position):
        distances = ((parts[:, position, None] - books[None, :, position]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        for position in range(4):
            which = look_up(position)[0]
            for entry in set(which.tolist()):
                books[entry, position] = parts[which == entry, position].sum(axis=0) // (which == entry).sum()
    found = [look_up(position) for position in range(4)]
    codes = ["".join(f"{which[i]:02x}" for which, _ in found) for i in range(len(ids))]
    return {int(ids[k]): (codes[i], int(sum(e[i] for _, e in found))) for i, k in enumerate(order)}, books


@pytest.mark.parametrize("scale", [1, 300])
def test_codes_match_plain_rounds(spark, scale):
    """A third of the vectors are equal; large components need the exact path for whole numbers."""
    pick = np.random.default_rng(5)
    vectors = np.float32(pick.normal(size=(900, 8)) * scale)
    vectors[::3] = vectors[0]
    ids = pick.permutation(900)
    table = spark.createDataFrame([(int(i), v.tolist(), "old", 1) for i, v in zip(ids, vectors, strict=True)], ROWS)
    out, books = vector_codes.compress_vectors(table.repartition(7), entries=20)
    expected, plain_books = plain(ids, vectors, 20)
    assert {r.vec_id: (r.code, r.error) for r in out.collect()} == expected
    assert (books == plain_books.transpose(1, 0, 2)).all()


def test_odd_vectors(spark):
    rows = [(1, [0.5] * 4), (1, [0.5] * 4), (2, None), (3, [0.1, None, 0.2, 0.3]), (4, [float("nan")] * 4),
            (5, [float("inf"), 0.0, 0.0, 0.0]), (6, [0.25] * 8), (7, [0.1] * 3), (None, [-0.75] * 4), (8, [3e38] * 4)]
    table = spark.createDataFrame([(i, v, "old", i) for i, v in rows], ROWS)
    out, _ = vector_codes.compress_vectors(table)
    found = sorted(((r.vec_id, r.code, r.error) for r in out.collect()), key=repr)
    assert found == sorted([(1, "00000000", 0), (1, "00000000", 0), (6, None, None), (7, None, None),
                            (8, "02020202", 0), (None, "03030303", 0)], key=repr)
    assert out.columns == ["vec_id", "embedding", "label", "code", "error"]
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0


def test_group_sums_put_null_groups_together(spark):
    table = spark.createDataFrame([(1, None, 5), (2, None, 7), (3, 1, 1), (4, 1, None), (5, 2, None)], "id int, label int, error long")
    out = vector_codes.with_group_sum(table, "label", "error", "total")
    assert {r.id: r.total for r in out.collect()} == {1: 12, 2: 12, 3: 1, 4: 1, 5: None}
