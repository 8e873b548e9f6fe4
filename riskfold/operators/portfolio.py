"""Portfolio views: delinquency shares per month offset, and roll rates.

Distinct loan counts per month are computed in two aggregation steps:
first per (month, loan), which spreads the shuffle over loans and
collapses repeated rows map-side, then per month over those small
per-loan rows.  No Expand of the input is needed for the three distinct
counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.operators.bureau import status_level


def bureau_delinquency_by_month(bureau_balance: DataFrame) -> DataFrame:
    """Per month offset: reporting loans, loans with a level, loans in arrears,
    and the share in arrears among those reporting a level."""
    rows = bureau_balance.where(F.col("MONTHS_BALANCE").isNotNull() & F.col("SK_ID_BUREAU").isNotNull())
    level = status_level("STATUS")
    per_loan = rows.groupBy("MONTHS_BALANCE", "SK_ID_BUREAU").agg(
        F.max(F.when(level.isNotNull(), 1).otherwise(0)).alias("reported"),
        F.max(F.when(level > 0, 1).otherwise(0)).alias("delinquent"),
    )
    g = per_loan.groupBy("MONTHS_BALANCE").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("reported").cast("bigint").alias("reported"),
        F.sum("delinquent").cast("bigint").alias("delinquent"),
    )
    return g.withColumn("delinquent_share", F.try_divide(F.col("delinquent"), F.col("reported")))


def pos_delinquency_by_month(pos_cash_balance: DataFrame) -> DataFrame:
    """Per month offset: contracts, contracts past due, their share, and the
    mean days past due over the month's rows (repeats included)."""
    rows = pos_cash_balance.where(F.col("MONTHS_BALANCE").isNotNull())
    per_contract = rows.groupBy("MONTHS_BALANCE", "SK_ID_PREV").agg(
        F.max(F.when(F.col("SK_DPD") > 0, 1).otherwise(0)).alias("late"),
        F.sum("SK_DPD").alias("dpd_sum"),
        F.count("SK_DPD").alias("dpd_n"),
    )
    g = per_contract.groupBy("MONTHS_BALANCE").agg(
        F.count("SK_ID_PREV").alias("contracts"),
        F.sum("late").cast("bigint").alias("late"),
        F.sum("dpd_sum").alias("dpd_sum"),
        F.sum("dpd_n").alias("dpd_n"),
    )
    return g.select(
        "MONTHS_BALANCE",
        "contracts",
        "late",
        F.try_divide(F.col("late"), F.col("contracts")).alias("late_share"),
        F.try_divide(F.col("dpd_sum"), F.col("dpd_n")).alias("dpd_mean"),
    )


def arrears_transitions(bureau_balance: DataFrame) -> DataFrame:
    """Roll rates: how loans move between status codes from one month to the next.

    One row per pair of codes with ``moves`` and their ``share`` of all moves from the
    first code.  A loan with several codes in a month moves from, or to, each of them;
    repeated rows count once and a missing month makes no move.  Every row is sent to
    its own month and to the one before, so a single shuffle brings both ends together.
    """
    rows = bureau_balance.where(F.col("SK_ID_BUREAU").isNotNull() & F.col("MONTHS_BALANCE").isNotNull() & F.col("STATUS").isNotNull())
    none = F.lit(None).cast("string")
    ends = F.array(
        F.struct(F.col("MONTHS_BALANCE").alias("month"), F.col("STATUS").alias("left"), none.alias("reached")),
        F.struct((F.col("MONTHS_BALANCE") - 1).alias("month"), none.alias("left"), F.col("STATUS").alias("reached")),
    )
    months = rows.select("SK_ID_BUREAU", F.inline(ends)).groupBy("SK_ID_BUREAU", "month")
    months = months.agg(F.collect_set("left").alias("left"), F.collect_set("reached").alias("reached"))
    moves = months.select(F.explode("left").alias("from_status"), "reached").select("from_status", F.explode("reached").alias("to_status"))
    counts = moves.groupBy("from_status", "to_status").agg(F.count("*").alias("moves"))
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_status")))
