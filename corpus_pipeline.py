"""Prepares a corpus for training: five stages from raw documents to a shuffled mix.

``run`` reads ``documents`` (and ``benchmark``) from a folder.  Every stage works on
all that its predecessor kept and is written as a table, so a run that loses
executors or stops goes on from the last stage's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import decontamination, line_dedup, ngram_join, quality, source_mixing
from riskfold.llm.storage import written


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as its texts now have it."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, and lines that too many documents of a source share."""
    return _measured(quality.clean(docs))


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one line of each group of nearly equal lines; documents of which nothing is left go."""
    return _measured(line_dedup.dedup_lines(docs)).where(F.coalesce(F.trim("text"), F.lit("")) != "")


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each class of near duplicates, also of repeated rows and rows without an id."""
    number = "row"
    while number in docs.columns:
        number += "_"
    rows = written(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    extra = ngram_join.ngram_join(rows, number).where(f"{number} <> class_id").select(number)
    return rows.join(written(extra, "extra"), number, "left_anti").select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.without_test_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that each source has a share by the square root of its size, in random order."""
    return source_mixing.mix_sources(docs, source_mixing.tempered_weights(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("n-gram jaccard join", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages applied to ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "stage")
    return docs
