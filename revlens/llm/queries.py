"""Corpus operators bound to a folder of tables, one function per query.

Each takes ``(spark, base_dir)``, applies one operator with production parameters
to the whole table it is meant for, and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (decontamination, exact_dedup, language_id, language_model, lexical_search, mixing, near_dedup,
                         page_text, personal_data, token_counts, token_files, toxicity, vector_codes)
from revlens.llm.common import id_remainder, saved
from revlens.session import fresh_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def mix_to_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document enter a mix of sources weighted 5, 2, 1 in turn."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of each document and the copy that stays."""
    return exact_dedup.exact_duplicates(_table(spark, base_dir, "documents"))


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact token count of each document and whether it exceeds 2,048 tokens."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = token_counts.total_tokens(F.col("prefix_tokens"))
    return token_counts.prefix_token_counts(docs, path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.alias("n_tokens"), (tokens > 2048).alias("over_limit"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language_id.learn_languages(docs.filter(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates of each document, by shingles of four words."""
    return near_dedup.near_duplicates(_table(spark, base_dir, "documents"), width=4)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and all spans."""
    found = personal_data.personal_data(_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labels."""
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    labels = _table(spark, base_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic_spans")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the passage."""
    return decontamination.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of each document under a model trained on nine tenths of them."""
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    return language_model.score_texts(_table(spark, base_dir, "documents"), held_out)


def token_files_read_back(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, from compressed files of all documents."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, base_dir, "documents"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path, end_id=2)
    return token_files.read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_code_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of each embedding, the error of all with its label, and a digest of the codebooks."""
    vectors = _table(spark, base_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, books = vector_codes.compress_vectors(vectors)
    coded = saved(coded.drop("embedding"))
    return vector_codes.with_group_sum(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return lexical_search.rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
