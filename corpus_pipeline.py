"""Prepares a text corpus for training: language, repeated lines, near duplicates, benchmark leaks, packing.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  All but the last return documents with the columns they came
with.  Every stage works on what the stage before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm import decontamination, language_id, line_dedup, near_dedup, packing
from matchcast.llm.common import stored


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents without letters or in no known language."""
    return language_id.keep_identified(docs, language_id.fit_languages(docs))


def own_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that at least three documents share, and bring ``n_chars`` up to date."""
    cut = line_dedup.drop_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("language", known_languages),
    ("lines", own_lines),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
