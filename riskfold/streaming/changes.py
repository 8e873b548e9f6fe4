"""Tables kept current by adding the rows that each batch changed.

A batch's rows are plain Parquet in a folder of their own, ``<table>/batch=<number>``,
replaced if the batch is repeated after a stop.  Readers take each key's row of the
newest batch.  Once many batches have come together, :func:`compact` writes the current
rows to a new table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.sources.sinks import write_table

BATCH = "batch"


def write_changes(rows: DataFrame, path: str, batch: int) -> None:
    """Adds new and changed rows as batch number ``batch``; writing it again gives the same table."""
    write_table(rows, f"{path}/{BATCH}={batch}")


def current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key."""
    rows = spark.read.parquet(path)
    others = [c for c in rows.columns if c not in (*keys, BATCH)]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others) if others else F.lit(0), BATCH).alias("newest"))
    return newest.select(*keys, *(F.col(f"newest.{c}") for c in others))


def compact(spark: SparkSession, path: str, keys: Sequence[str], new_path: str) -> None:
    """Writes the current rows to ``new_path`` as one batch, which later batches can follow."""
    last = spark.read.parquet(path).agg(F.max(BATCH)).first()[0]
    write_changes(current_rows(spark, path, keys), new_path, last or 0)
