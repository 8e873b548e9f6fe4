"""Point-of-sale and cash contract monthly snapshots, rolled up per client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions import div_or_zero, flag, nan_to_null, zero_if_null
from riskfold.sources.tables import require_builder_columns, typed

POS_CASH_FEATURE_COLUMNS = [
    "POS_RECORD_COUNT",
    "POS_MONTHS_OLDEST",
    "POS_MONTHS_MOST_RECENT",
    "POS_DPD_MAX",
    "POS_DPD_MEAN",
    "POS_DPD_DEF_MAX",
    "POS_INSTALLMENT_PROGRESS_MEAN",
    "POS_MONTH_SPAN",
    "POS_DPD_RATIO",
    "POS_DPD_DEF_RATIO",
    "POS_RECENT_1Y_DPD_RATIO",
    "POS_HAS_DPD_FLAG",
]

# Columns of the per-row progress signals.
PROGRESS_COLUMNS = [
    "SK_ID_PREV",
    "SK_ID_CURR",
    "MONTHS_BALANCE",
    "CNT_INSTALMENT",
    "CNT_INSTALMENT_FUTURE",
    "SK_DPD",
    "SK_DPD_DEF",
]

# The "recent" late-month ratio compares the month offset with this bound.
# The established definition compares months with -365 (about 30 years, so
# nearly every month counts); pass -12 for a last-twelve-months window.
RECENT_MONTHS = -365

_COLUMNS = [
    "SK_ID_CURR",
    "MONTHS_BALANCE",
    "SK_DPD",
    "SK_DPD_DEF",
    "CNT_INSTALMENT",
    "CNT_INSTALMENT_FUTURE",
]


def installment_progress(
    total: str | Column = "CNT_INSTALMENT", left: str | Column = "CNT_INSTALMENT_FUTURE"
) -> Column:
    """Share of the schedule repaid; 0 when undefined, not clipped."""
    total_c = nan_to_null(total)
    return div_or_zero(total_c - nan_to_null(left), total_c)


def pos_cash_row_progress(pos_cash_balance: DataFrame) -> DataFrame:
    """Each monthly row with its repayment progress and lateness flags."""
    p = typed(
        pos_cash_balance,
        "pos_cash_balance",
        PROGRESS_COLUMNS,
    )
    return p.select(
        "SK_ID_PREV",
        "SK_ID_CURR",
        "MONTHS_BALANCE",
        installment_progress().alias("progress"),
        flag(F.col("SK_DPD") > 0).alias("is_late"),
        flag(F.col("SK_DPD_DEF") > 0).alias("is_late_def"),
    )


def pos_cash_rows(pos_cash_balance: DataFrame) -> DataFrame:
    """Typed monthly rows with a client key."""
    require_builder_columns(pos_cash_balance, "pos_cash_features")
    return typed(pos_cash_balance, "pos_cash_balance", _COLUMNS).where(F.col("SK_ID_CURR").isNotNull())


def pos_cash_aggregates(recent_months: int = RECENT_MONTHS) -> list[Column]:
    """Mergeable per-client aggregates of monthly rows (also usable in a stream)."""
    late = F.col("SK_DPD") > 0
    return [
        F.count("MONTHS_BALANCE").alias("m"),
        F.min("MONTHS_BALANCE").alias("m_min"),
        F.max("MONTHS_BALANCE").alias("m_max"),
        F.max("SK_DPD").alias("dpd_max"),
        F.avg("SK_DPD").alias("dpd_mean"),
        F.max("SK_DPD_DEF").alias("dpd_def_max"),
        F.avg(installment_progress()).alias("progress_mean"),
        F.sum(flag(late)).alias("n_late"),
        F.sum(flag(F.col("SK_DPD_DEF") > 0)).alias("n_late_def"),
        F.sum(flag(late & (F.col("MONTHS_BALANCE") > F.lit(recent_months)))).alias("n_late_recent"),
    ]


def pos_cash_finalize(g: DataFrame) -> DataFrame:
    """Turn per-client aggregates into the 12 features."""
    return g.select(
        "SK_ID_CURR",
        F.col("m").alias("POS_RECORD_COUNT"),
        zero_if_null("m_min").alias("POS_MONTHS_OLDEST"),
        zero_if_null("m_max").alias("POS_MONTHS_MOST_RECENT"),
        zero_if_null("dpd_max").alias("POS_DPD_MAX"),
        F.coalesce("dpd_mean", F.lit(0.0)).alias("POS_DPD_MEAN"),
        zero_if_null("dpd_def_max").alias("POS_DPD_DEF_MAX"),
        F.coalesce("progress_mean", F.lit(0.0)).alias("POS_INSTALLMENT_PROGRESS_MEAN"),
        zero_if_null(F.col("m_max") - F.col("m_min")).alias("POS_MONTH_SPAN"),
        div_or_zero("n_late", "m").alias("POS_DPD_RATIO"),
        div_or_zero("n_late_def", "m").alias("POS_DPD_DEF_RATIO"),
        div_or_zero("n_late_recent", "m").alias("POS_RECENT_1Y_DPD_RATIO"),
        flag(F.col("dpd_max") > 0).alias("POS_HAS_DPD_FLAG"),
    )


def pos_cash_features(pos_cash_balance: DataFrame, recent_months: int = RECENT_MONTHS) -> DataFrame:
    """Roll monthly contract rows up to 12 delay and progress features per client.

    Rows count with repeats; ratios divide by rows with a month, so they
    may exceed 1.  A condition on a null value is false.  Empty
    statistics give 0; no output is null.  One hash aggregate, one shuffle.
    """
    g = pos_cash_rows(pos_cash_balance).groupBy("SK_ID_CURR").agg(*pos_cash_aggregates(recent_months))
    return pos_cash_finalize(g)
