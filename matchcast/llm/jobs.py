"""Corpus jobs: functions of (spark, data_dir) that read the tables under ``data_dir`` and return a result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm import (decontamination, language_id, line_dedup, lm_scoring, near_dedup, packing, suffix_dedup,
                           token_alignment, toxicity, unit_dedup)
from matchcast.llm.common import id_bucket, stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences and runs of short sentences that occurred earlier in the corpus, by their place in each document."""
    return unit_dedup.repeated_units(_table(spark, data_dir, "documents"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines of 20 characters or more that at least 3 documents hold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    cut = line_dedup.drop_repeated_lines(docs, counts=("n_lines", "n_dropped"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def masked_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's words are, given the words around them."""
    docs = _table(spark, data_dir, "documents")
    return lm_scoring.score_documents(docs, lm_scoring.fit_masked_model(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, also with other numbers, names or units."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them; ``held_out`` marks the others."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", id_bucket("doc_id", 4) == 2)
    model = language_id.fit_languages(docs.where("not held_out"))
    found = language_id.predict_languages(docs, model)
    return found.select("doc_id", (id_bucket("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "cosine", "rejected")


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the bytes of 100-byte strings that start earlier in the corpus."""
    cut = suffix_dedup.remove_repeated_strings(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels; ``held_out`` marks the other documents."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    index = toxicity.fit_examples(docs, labels.where(id_bucket("doc_id", 3) != 1))
    found = toxicity.toxicity_scores(docs, index)
    return found.select("doc_id", (id_bucket("doc_id", 3) == 1).alias("held_out"), "score", "predicted", "evidence", "terms")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of up to 4096 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), packing.tokenizer_path())


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of two vocabularies aligned in every document, and how usual the links between them are in the whole corpus."""
    aligned = token_alignment.aligned_tokens(_table(spark, data_dir, "documents"), *token_alignment.tokenizer_paths())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    kept = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links", "times")
    return token_alignment.link_agreement(stored(kept, "token-groups"))
