"""The corpus pipeline on a few texts made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_drops_its_own(spark, tmp_path):
    pick = random.Random(1)
    names = ["".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(pick.choice(names) for _ in range(80)) for _ in range(12)]
    passage = " ".join(pick.choice(names) for _ in range(20))
    near = texts[1].rsplit(" ", 1)[0] + " changed"
    rows = [*enumerate(texts), (20, "123 456"), (21, texts[0].upper()), (22, near), (23, f"{texts[2]} {passage} end"), (24, None)]
    docs = spark.createDataFrame([(i, t, "en", "one", 0) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r.copies for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Of equal texts the largest id stays, of near ones the smallest; one source is taken once as a whole.
    assert found == dict.fromkeys([*range(1, 12), 21], 1)
