"""Histories rewound to an earlier cutoff, so features built from them use
only what was known then (no leakage from later rows).

Each function keeps the rows dated at or before the cutoff, treats what
happened after it as unknown, and shifts the time offsets so the cutoff
becomes day (or month) 0.  The regular feature builders then apply
unchanged.  An outside credit's status, debt and overdue amount change over
time, so they come from the last report before the cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# What a credit bureau reports anew over the life of a loan.
REPORTED_COLUMNS = ("CREDIT_ACTIVE", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_MAX_OVERDUE")


def _shift(df: DataFrame, columns: list[str], cutoff: int) -> DataFrame:
    return df.withColumns({c: F.col(c) - F.lit(cutoff) for c in columns})


def bureau_opened_by(bureau: DataFrame, cutoff_day: int) -> DataFrame:
    """Outside credits opened up to ``cutoff_day``, re-based to it; rows without a credit day go."""
    return _shift(bureau.where(F.col("DAYS_CREDIT") <= F.lit(cutoff_day)), ["DAYS_CREDIT"], cutoff_day)


def bureau_as_of(bureau: DataFrame, snapshots: DataFrame, cutoff_day: int) -> DataFrame:
    """:func:`bureau_opened_by`, with each loan's values as last reported up to the cutoff.

    Of reports on the same day the one with the greatest ``SNAPSHOT_ID`` counts, nulls
    included; a loan without a report has nulls.
    """
    known = snapshots.where(F.col("DAYS_SNAPSHOT") <= F.lit(cutoff_day)).groupBy("SK_ID_BUREAU")
    latest = known.agg(F.max(F.struct("DAYS_SNAPSHOT", "SNAPSHOT_ID", *REPORTED_COLUMNS)).alias("report"))
    rows = bureau_opened_by(bureau, cutoff_day).drop(*REPORTED_COLUMNS).join(latest, "SK_ID_BUREAU", "left")
    return rows.select("*", *(F.col(f"report.{c}").alias(c) for c in REPORTED_COLUMNS)).drop("report")


def bureau_balance_as_of(bureau_balance: DataFrame, cutoff_month: int) -> DataFrame:
    """Month rows up to ``cutoff_month``, re-based so the cutoff is month 0."""
    kept = bureau_balance.where(F.col("MONTHS_BALANCE") <= F.lit(cutoff_month))
    return _shift(kept, ["MONTHS_BALANCE"], cutoff_month)


def pos_cash_as_of(pos_cash_balance: DataFrame, cutoff_month: int) -> DataFrame:
    """POS/cash months up to ``cutoff_month``, re-based so the cutoff is month 0."""
    kept = pos_cash_balance.where(F.col("MONTHS_BALANCE") <= F.lit(cutoff_month))
    return _shift(kept, ["MONTHS_BALANCE"], cutoff_month)


def previous_application_as_of(previous_application: DataFrame, cutoff_day: int) -> DataFrame:
    """Earlier applications decided up to ``cutoff_day``, re-based to it."""
    kept = previous_application.where(F.col("DAYS_DECISION") <= F.lit(cutoff_day))
    return _shift(kept, ["DAYS_DECISION"], cutoff_day)


def installments_as_of(installments: DataFrame, cutoff_day: int) -> DataFrame:
    """Installments due up to ``cutoff_day``; payments arriving after it are
    not yet known (payment day and amount become null); re-based to it."""
    kept = installments.where(F.col("DAYS_INSTALMENT") <= F.lit(cutoff_day))
    late = F.col("DAYS_ENTRY_PAYMENT") > F.lit(cutoff_day)
    kept = kept.withColumns(
        {
            "AMT_PAYMENT": F.when(late, F.lit(None).cast("double")).otherwise(F.col("AMT_PAYMENT")),
            "DAYS_ENTRY_PAYMENT": F.when(late, F.lit(None).cast("bigint")).otherwise(F.col("DAYS_ENTRY_PAYMENT")),
        }
    )
    return _shift(kept, ["DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"], cutoff_day)
