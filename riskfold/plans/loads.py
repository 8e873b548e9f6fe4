"""Jobs that turn delimited text exports into typed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.sources.delimited import load_delimited, load_windows_1252
from riskfold.sources.sinks import write_and_read


def load_text_table(spark: SparkSession, text_path: str, table: str, out_path: str) -> DataFrame:
    """Read ``table`` from a comma-separated file bound by header names,
    write it typed as Parquet at ``out_path`` and return the written table."""
    return write_and_read(load_delimited(spark, text_path, table), out_path)


def load_column_dictionary(spark: SparkSession, text_path: str, out_path: str) -> DataFrame:
    """Read the Windows-1252 column dictionary file and write it as Parquet."""
    return load_windows_1252(spark, text_path, "column_dictionary", out_path)
