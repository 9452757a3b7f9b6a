"""Clean a text corpus: language, copies, benchmark passages, then a weighted mix.

``STAGES`` lists the steps in order. Each takes the session, the documents that the
step before kept, and the folder of tables, and returns documents. ``run`` writes
what each step keeps as Parquet and hands the next one what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontamination, exact_dedup, language_id, mixing, near_dedup
from revlens.session import fresh_dir

#: Share of a text's words that its language must have.
MAIN_LANGUAGE_SHARE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with one main language: it labels at least half of the words.

    A text without letters has none. A corpus in which no document names its language is left as it is.
    """
    model = language_id.learn_languages(docs)
    if not model:
        return docs
    found = language_id.identify_languages(docs, model)
    kept = (F.col("lang_pred") != "und") & (F.col("score") >= MAIN_LANGUAGE_SHARE)
    return found.filter(kept).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighted mix takes, with ``copies``: how often it takes each."""
    return mixing.mix_sources(docs, mixing.word_count(F.col("text"))).filter("copies > 0")


STAGES = [
    ("language", keep_identified),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; what each keeps stays below ``spark.checkpoint.dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
