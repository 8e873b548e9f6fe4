"""Alerts for payments arriving more than 30 days late.

A stateless streaming filter with a Parquet file sink: the sink records
which files each micro-batch committed in its metadata log, and the
checkpoint records which input files were read, so after a stop and
restart every qualifying row is written exactly once.  Readers of the
output folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.installments import LATE_DAYS
from riskfold.streaming.features import FILES_PER_BATCH, read_arriving

ALERT_COLUMNS = ["SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "dpd"]


def late_payment_alerts(rows: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """One alert per payment row with a client and a delay above ``late_days``;
    repeated rows alert once per occurrence."""
    dpd = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    return (
        rows.where(F.col("SK_ID_CURR").isNotNull() & (dpd > F.lit(late_days)))
        .withColumn("dpd", dpd)
        .select(*ALERT_COLUMNS)
    )


def late_payment_alert_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Append alerts for every payment that has arrived, then stop; rerun to
    continue from the checkpoint.  Returns the alert table."""
    alerts = late_payment_alerts(read_arriving(spark, source, "installments_payments", files_per_batch))
    (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.parquet(out_path)
