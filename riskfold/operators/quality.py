"""Input quality checks: required columns, rows without a client key,
client coverage of each history source, and orphan balance loans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.sources.sinks import write_table
from riskfold.sources.tables import REQUIRED_COLUMNS


def required_columns_check(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (builder, required column) saying whether the builder's
    input table has a column of exactly that name.  Runs on schemas only."""
    rows = []
    for builder, (table, needed) in REQUIRED_COLUMNS.items():
        have = set(tables[table].columns) if table in tables else set()
        rows += [(builder, table, c, c in have) for c in needed]
    return spark.createDataFrame(
        rows, "builder string, table_name string, column_name string, present boolean"
    )


def quarantine_null_keys(df: DataFrame, path: str, table_name: str, key: str = "SK_ID_CURR") -> DataFrame:
    """Write ``df`` split by whether ``key`` is null, and count both parts.

    Rows with a key land under ``<path>/quarantined=false`` and rows without
    one, unchanged, under ``<path>/quarantined=true``.  Each part is written by
    a scan of its own, because a write to both would sort every task's rows.
    The counts are read back from what was written.
    """
    write_table(df.where(F.col(key).isNotNull()), f"{path}/quarantined=false")
    write_table(df.where(F.col(key).isNull()), f"{path}/quarantined=true")
    written = df.sparkSession.read.schema(df.withColumn("quarantined", F.lit(True)).schema).parquet(path)
    held = F.col("quarantined").cast("string") == F.lit("true")
    return written.agg(
        F.count(F.when(~held, 1)).alias("k"),
        F.count(F.when(held, 1)).alias("q"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("k", F.lit(0)).cast("bigint").alias("kept_rows"),
        F.coalesce("q", F.lit(0)).cast("bigint").alias("quarantined_rows"),
    )


def history_coverage(application: DataFrame, histories: Mapping[str, DataFrame]) -> DataFrame:
    """Per history source: current clients with history, without it, and
    clients the application table does not know.

    ``histories`` maps a source name to a frame of its client keys
    (``SK_ID_CURR``).  All sources are tagged and unioned with the
    application keys, grouped once by client (partial aggregation collapses
    a heavy client before the shuffle), and counted per source in a single
    final aggregate, so the plan has one shuffle at client grain.
    """
    names = list(histories)
    tagged = [application.select(F.col("SK_ID_CURR"), F.lit(-1).alias("src"))]
    for i, name in enumerate(names):
        tagged.append(
            histories[name].where(F.col("SK_ID_CURR").isNotNull()).select("SK_ID_CURR", F.lit(i).alias("src"))
        )
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    per_client = union.groupBy("SK_ID_CURR").agg(
        F.max(F.when(F.col("src") == -1, 1).otherwise(0)).alias("in_app"),
        *[F.max(F.when(F.col("src") == i, 1).otherwise(0)).alias(f"h{i}") for i in range(len(names))],
    )
    aggs = []
    for i in range(len(names)):
        h = F.col(f"h{i}") == 1
        a = F.col("in_app") == 1
        aggs += [
            F.sum(F.when(a & h, 1).otherwise(0)).alias(f"with{i}"),
            F.sum(F.when(a & ~h, 1).otherwise(0)).alias(f"without{i}"),
            F.sum(F.when(~a & h, 1).otherwise(0)).alias(f"unknown{i}"),
        ]
    totals = per_client.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("source"),
                    F.coalesce(F.col(f"with{i}"), F.lit(0)).cast("bigint").alias("clients"),
                    F.coalesce(F.col(f"without{i}"), F.lit(0)).cast("bigint").alias("clients_without"),
                    F.coalesce(F.col(f"unknown{i}"), F.lit(0)).cast("bigint").alias("unknown_clients"),
                )
                for i, name in enumerate(names)
            ]
        )
    )
    return totals.select(rows.alias("r")).select("r.*")


def balance_clients(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Client keys of bureau rows whose loan has at least one month row."""
    loans = bureau_balance.select("SK_ID_BUREAU").where(F.col("SK_ID_BUREAU").isNotNull()).distinct()
    return bureau.select("SK_ID_CURR", "SK_ID_BUREAU").join(loans, "SK_ID_BUREAU", "left_semi").select("SK_ID_CURR")


def orphan_balance_loans(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Loans with month rows but no bureau row, with their month-row counts.

    Month rows are counted per loan first (partial aggregation), then an
    anti join against the distinct bureau loan keys keeps the orphans.
    """
    counts = (
        bureau_balance.where(F.col("SK_ID_BUREAU").isNotNull())
        .groupBy("SK_ID_BUREAU")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    known = bureau.select("SK_ID_BUREAU").where(F.col("SK_ID_BUREAU").isNotNull())
    return counts.join(known, "SK_ID_BUREAU", "left_anti")
