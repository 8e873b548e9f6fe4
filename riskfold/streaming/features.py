"""Feature tables kept current while source rows keep arriving.

Each job is a Structured Streaming query over a folder of Parquet files:
new files are rows that arrived.  The query aggregates with Spark's
stateful streaming aggregation, whose state lives in the checkpoint
folder together with the read offsets, so a stopped job resumes where it
left off and no row is lost or counted twice.  Every micro-batch emits the
updated aggregate rows (``update`` mode); a ``foreachBatch`` sink turns
them into feature rows and adds them to a stored table under the
micro-batch's number.  The sink writes absolute values, so replaying a
micro-batch after a failure replaces it by the same rows.

Features whose counts are distinct (loans per client, applications per
client) are aggregated per (client, loan) in the stream; the sink stores
those partial rows and re-merges the touched clients' partials into
client features.  The client-level bureau job streams both bureau rows
and monthly status rows through one query, so a month row may arrive
before its loan's bureau row.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.bureau import (
    bureau_balance_aggregates,
    bureau_balance_finalize,
    bureau_client_features_from_parts,
    bureau_features_from_partials,
    bureau_loan_aggregates,
    status_level,
)
from riskfold.operators.installments import installments_aggregates
from riskfold.operators.pos_cash import pos_cash_aggregates, pos_cash_finalize
from riskfold.operators.previous_application import (
    application_aggregates,
    previous_application_from_partials,
    previous_application_rows,
)
from riskfold.sources.tables import SCHEMAS
from riskfold.streaming.changes import current_rows, write_changes

# Files taken per micro-batch when reading a folder of arriving files; None: all that have arrived.
FILES_PER_BATCH: int | None = None


def source_schema(table: str) -> str:
    """The declared schema of a source table as a DDL string."""
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[table].items())


def read_arriving(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """A stream of the rows of ``table`` as Parquet files land in ``folder``."""
    reader = spark.readStream.schema(source_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and stored tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def table(self, name: str) -> str:
        return os.path.join(self.root, name)


# State store used for the streaming aggregations unless the session picks
# one: RocksDB keeps per-key state on local disk with checkpointed changes,
# so state size is not bounded by executor memory.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_until_caught_up(
    stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None
) -> None:
    """Process every row available now, in micro-batches, then stop.

    Run it on a schedule (or swap in a processing-time trigger) to keep the
    tables current; each run resumes from the checkpoint.
    """
    spark = stream.sparkSession
    if spark.conf.get(STATE_STORE_CONF, None) is None:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)

    def persisted_sink(batch: DataFrame, epoch: int) -> None:
        # Sinks read the micro-batch several times; keep it instead of
        # re-running the micro-batch plan for each read.
        batch = batch.persist()
        try:
            sink(batch, epoch)
        finally:
            batch.unpersist()

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(persisted_sink)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer.trigger(availableNow=True).start().awaitTermination()


# -- bureau_balance: one feature row per loan ---------------------------------


def bureau_balance_features_stream(
    spark: SparkSession, source: str, paths: StreamPaths, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    rows = read_arriving(spark, source, "bureau_balance", files_per_batch).where(F.col("SK_ID_BUREAU").isNotNull())
    agg = rows.groupBy("SK_ID_BUREAU").agg(*bureau_balance_aggregates())
    out = paths.table("bureau_balance_features")

    def sink(batch: DataFrame, epoch: int) -> None:
        write_changes(bureau_balance_finalize(batch), out, epoch)

    run_until_caught_up(agg, sink, paths.checkpoint, "bureau_balance_features")
    return current_rows(spark, out, ["SK_ID_BUREAU"])


# -- pos_cash_balance and installments: one feature row per client -----------


def pos_cash_features_stream(
    spark: SparkSession, source: str, paths: StreamPaths, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    rows = read_arriving(spark, source, "pos_cash_balance", files_per_batch).where(F.col("SK_ID_CURR").isNotNull())
    agg = rows.groupBy("SK_ID_CURR").agg(*pos_cash_aggregates())
    out = paths.table("pos_cash_features")

    def sink(batch: DataFrame, epoch: int) -> None:
        write_changes(pos_cash_finalize(batch), out, epoch)

    run_until_caught_up(agg, sink, paths.checkpoint, "pos_cash_features")
    return current_rows(spark, out, ["SK_ID_CURR"])


def installments_features_stream(
    spark: SparkSession, source: str, paths: StreamPaths, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    rows = read_arriving(spark, source, "installments_payments", files_per_batch).where(F.col("SK_ID_CURR").isNotNull())
    agg = rows.groupBy("SK_ID_CURR").agg(*installments_aggregates(rows))
    out = paths.table("installments_features")

    def sink(batch: DataFrame, epoch: int) -> None:
        write_changes(batch, out, epoch)

    run_until_caught_up(agg, sink, paths.checkpoint, "installments_features")
    return current_rows(spark, out, ["SK_ID_CURR"])


# -- bureau and previous_application: per-loan partials, then clients --------


def _partials_then_clients(
    spark: SparkSession,
    partial_stream: DataFrame,
    paths: StreamPaths,
    partial_key: str,
    to_features: Callable[[DataFrame], DataFrame],
    name: str,
) -> DataFrame:
    partials_path = paths.table(f"{name}_partials")
    out = paths.table(name)

    def sink(batch: DataFrame, epoch: int) -> None:
        write_changes(batch, partials_path, epoch)
        partials = current_rows(spark, partials_path, ["SK_ID_CURR", partial_key])
        touched = batch.select("SK_ID_CURR").distinct()
        write_changes(to_features(partials.join(touched, "SK_ID_CURR", "left_semi")), out, epoch)

    run_until_caught_up(partial_stream, sink, paths.checkpoint, name)
    return current_rows(spark, out, ["SK_ID_CURR"])


def bureau_features_stream(
    spark: SparkSession, source: str, paths: StreamPaths, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    rows = read_arriving(spark, source, "bureau", files_per_batch).where(F.col("SK_ID_CURR").isNotNull())
    rows = rows.withColumns(
        {
            c: F.nanvl(c, F.lit(None).cast("double"))
            for c in ("AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_MAX_OVERDUE")
        }
    )
    partial = rows.groupBy("SK_ID_CURR", "SK_ID_BUREAU").agg(*bureau_loan_aggregates())
    return _partials_then_clients(
        spark, partial, paths, "SK_ID_BUREAU", bureau_features_from_partials, "bureau_features"
    )


def previous_application_features_stream(
    spark: SparkSession, source: str, paths: StreamPaths, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    rows = previous_application_rows(read_arriving(spark, source, "previous_application", files_per_batch))
    rows = rows.where(F.col("SK_ID_CURR").isNotNull())
    partial = rows.groupBy("SK_ID_CURR", "SK_ID_PREV").agg(*application_aggregates())
    return _partials_then_clients(
        spark, partial, paths, "SK_ID_PREV", previous_application_from_partials, "previous_application_features"
    )


# -- client-level bureau features from two arriving sources --------------------

_KIND = "kind"


def bureau_client_features_stream(
    spark: SparkSession,
    bureau_source: str,
    balance_source: str,
    paths: StreamPaths,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Client-level bureau features over two streams, bureau rows and month rows.

    Both sources feed one streaming aggregation keyed by (kind, loan,
    client): bureau rows give per (client, loan) row counts and newest
    credit day; month rows give per-loan balance aggregates.  The sink
    stores loan features and bureau partials, finds the clients touched by
    either (clients owning a touched loan included), rebuilds their loan
    frame rows and re-aggregates their client features.
    """
    bureau = read_arriving(spark, bureau_source, "bureau", files_per_batch).select(
        F.lit("b").alias(_KIND),
        "SK_ID_BUREAU",
        "SK_ID_CURR",
        "DAYS_CREDIT",
        F.lit(None).cast("bigint").alias("MONTHS_BALANCE"),
        F.lit(None).cast("string").alias("STATUS"),
    )
    months = read_arriving(spark, balance_source, "bureau_balance", files_per_batch).select(
        F.lit("m").alias(_KIND),
        "SK_ID_BUREAU",
        F.lit(None).cast("bigint").alias("SK_ID_CURR"),
        F.lit(None).cast("bigint").alias("DAYS_CREDIT"),
        "MONTHS_BALANCE",
        "STATUS",
    )
    rows = bureau.unionByName(months).where(F.col("SK_ID_BUREAU").isNotNull())
    rows = rows.where((F.col(_KIND) == "m") | F.col("SK_ID_CURR").isNotNull())
    is_month = F.col(_KIND) == "m"
    level = status_level("STATUS")
    agg = rows.groupBy(_KIND, "SK_ID_BUREAU", "SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("DAYS_CREDIT").alias("days_credit_max"),
        F.count(F.when(is_month, F.col("MONTHS_BALANCE"))).alias("n"),
        F.min("MONTHS_BALANCE").alias("m_min"),
        F.max("MONTHS_BALANCE").alias("m_max"),
        F.max(level).alias("level_max"),
        F.sum(F.when(level > 0, 1).otherwise(0)).alias("n_pos"),
    )
    loans_path = paths.table("bureau_balance_features")
    partials_path = paths.table("bureau_loan_rows")
    out = paths.table("bureau_client_features")

    def sink(batch: DataFrame, epoch: int) -> None:
        loan_rows = batch.where(F.col(_KIND) == "m").select(
            "SK_ID_BUREAU", "n", "m_min", "m_max", "level_max", "n_pos"
        )
        bureau_rows = batch.where(F.col(_KIND) == "b").select(
            "SK_ID_CURR", "SK_ID_BUREAU", "rows", "days_credit_max"
        )
        write_changes(bureau_balance_finalize(loan_rows), loans_path, epoch)
        write_changes(bureau_rows, partials_path, epoch)
        partials = current_rows(spark, partials_path, ["SK_ID_CURR", "SK_ID_BUREAU"])
        owners = partials.join(loan_rows.select("SK_ID_BUREAU"), "SK_ID_BUREAU", "left_semi")
        touched = bureau_rows.select("SK_ID_CURR").unionByName(owners.select("SK_ID_CURR")).distinct()
        client_rows = partials.join(touched, "SK_ID_CURR", "left_semi")
        # Each partial row stands for ``rows`` equal bureau rows and counts that often.
        loans = current_rows(spark, loans_path, ["SK_ID_BUREAU"])
        refreshed = bureau_client_features_from_parts(client_rows, loans, weight="rows", days_column="days_credit_max")
        write_changes(refreshed, out, epoch)

    run_until_caught_up(agg, sink, paths.checkpoint, "bureau_client_features")
    return current_rows(spark, out, ["SK_ID_CURR"])
