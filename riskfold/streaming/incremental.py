"""Batch refreshes of stored feature tables with newly arrived rows.

A refresh appends the new rows to a stored history (laid out by key
bucket and batch id, so re-applying a batch overwrites its own files
instead of adding rows), recomputes the features of exactly the keys the
batch touches from all of their history, and adds those rows to the stored
feature tables.  Only the history buckets of touched keys are read.
Batches are numbered in order; applying one twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.bureau import (
    bureau_balance_features,
    bureau_client_features_from_parts,
)
from riskfold.operators.installments import installments_features
from riskfold.sources.sinks import bucket_of
from riskfold.streaming.changes import current_rows, write_changes

BUCKET, BATCH = "bucket", "batch_id"
# Folders per history table; size so that one holds a few hundred MB at full scale.
BUCKETS = 64


def append_history(rows: DataFrame, path: str, key: str, batch_id: int, buckets: int = BUCKETS) -> None:
    """Store ``rows`` as batch ``batch_id`` of a history table; writing the
    same batch again replaces its files.  A bucket much larger than the others is
    split over several tasks."""
    (
        rows.withColumns({BUCKET: bucket_of(key, buckets), BATCH: F.lit(batch_id)})
        .hint("rebalance", BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET, BATCH)
        .parquet(path)
    )


def history_for_keys(spark: SparkSession, path: str, keys: DataFrame, key: str) -> DataFrame:
    """All stored history rows of the given keys, from their buckets only."""
    touched = [r[0] for r in keys.select(bucket_of(key, BUCKETS)).distinct().collect()]
    stored = spark.read.parquet(path).where(F.col(BUCKET).isin(touched))
    return stored.join(keys.select(key).distinct(), on=key, how="left_semi").drop(BUCKET, BATCH)


def refresh_installments_features(
    spark: SparkSession, batch: DataFrame, batch_id: int, history_path: str, features_path: str
) -> DataFrame:
    """Add a batch of payment rows and refresh the clients it touches."""
    append_history(batch, history_path, "SK_ID_CURR", batch_id)
    touched = batch.where(F.col("SK_ID_CURR").isNotNull()).select("SK_ID_CURR").distinct()
    rows = history_for_keys(spark, history_path, touched, "SK_ID_CURR")
    write_changes(installments_features(rows), features_path, batch_id)
    return current_rows(spark, features_path, ["SK_ID_CURR"])


def refresh_bureau_client_features(
    spark: SparkSession,
    month_batch: DataFrame,
    batch_id: int,
    bureau: DataFrame,
    history_path: str,
    loans_path: str,
    clients_path: str,
) -> DataFrame:
    """Add a batch of monthly status rows, refresh the loans it touches,
    then the clients owning those loans.

    Loan features are recomputed from all stored months of the touched
    loans.  Client features are recomputed from the touched clients'
    bureau rows, with their loans' stored features and their bureau
    client features, by the same plan as the full build.
    """
    append_history(month_batch, history_path, "SK_ID_BUREAU", batch_id)
    touched_loans = month_batch.where(F.col("SK_ID_BUREAU").isNotNull()).select("SK_ID_BUREAU").distinct()
    months = history_for_keys(spark, history_path, touched_loans, "SK_ID_BUREAU")
    write_changes(bureau_balance_features(months), loans_path, batch_id)

    owners = (
        bureau.join(touched_loans, "SK_ID_BUREAU", "left_semi")
        .where(F.col("SK_ID_CURR").isNotNull())
        .select("SK_ID_CURR")
        .distinct()
    )
    client_bureau = bureau.join(owners, "SK_ID_CURR", "left_semi")
    client_loans = client_bureau.select("SK_ID_BUREAU").distinct()
    loan_features = current_rows(spark, loans_path, ["SK_ID_BUREAU"]).join(client_loans, "SK_ID_BUREAU", "left_semi")
    refreshed = bureau_client_features_from_parts(client_bureau, loan_features)
    write_changes(refreshed, clients_path, batch_id)
    return current_rows(spark, clients_path, ["SK_ID_CURR"])
