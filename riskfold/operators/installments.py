"""Installment payments: row signals and per-client lateness features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions import eps_ratio, flag, floor_at_zero, nan_to_null, zero_if_null
from riskfold.functions.expressions import col
from riskfold.sources.tables import require_builder_columns, typed

INSTALLMENTS_FEATURE_COLUMNS = [
    "INST_DPD_MEAN",
    "INST_DPD_MAX",
    "INST_LATE_RATIO",
    "INST_DPD_30_RATIO",
    "INST_PAYMENT_RATIO_MEAN",
    "INST_PAYMENT_RATIO_MIN",
    "INST_LOW_PAYMENT_RATIO",
    "INST_RECENT_DPD_MEAN_90D",
    "INST_RECENT_LATE_RATIO_90D",
    "INST_DPD_TREND",
]

# Tolerance used in the payment ratio and the underpayment test.
EPS = 1e-9
# Days late beyond which a payment counts as seriously late.
LATE_DAYS = 30
# Due days at or after this offset form the recent window.
RECENT_DAYS = -90

_COLUMNS = [
    "SK_ID_CURR",
    "SK_ID_PREV",
    "DAYS_INSTALMENT",
    "DAYS_ENTRY_PAYMENT",
    "AMT_INSTALMENT",
    "AMT_PAYMENT",
]


def days_past_due(paid: str | Column = "DAYS_ENTRY_PAYMENT", due: str | Column = "DAYS_INSTALMENT") -> Column:
    """Days paid after the due day, 0 if early, null when either day is missing."""
    return floor_at_zero(col(paid) - col(due))


def payment_ratio(paid: str | Column = "AMT_PAYMENT", due: str | Column = "AMT_INSTALMENT") -> Column:
    """Paid over due (+eps), floored at 0; null when nothing is due or a side is missing."""
    return floor_at_zero(eps_ratio(nan_to_null(paid), nan_to_null(due), EPS))


def underpaid(paid: str | Column = "AMT_PAYMENT", due: str | Column = "AMT_INSTALMENT") -> Column:
    return nan_to_null(paid) + F.lit(EPS) < nan_to_null(due)


def installment_rows(installments: DataFrame) -> DataFrame:
    require_builder_columns(installments, "installments_features")
    return typed(installments, "installments_payments", _COLUMNS)


def installments_row_signals(installments: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Each payment row with its delay, payment ratio and the 0/1 flags the
    client features count; every row kept, including rows without a client."""
    p = installment_rows(installments)
    dpd = days_past_due()
    return p.select(
        "SK_ID_PREV",
        "SK_ID_CURR",
        "DAYS_INSTALMENT",
        dpd.alias("dpd"),
        payment_ratio().alias("pay_ratio"),
        flag(dpd > 0).alias("is_late"),
        flag(dpd > LATE_DAYS).alias("is_late_30"),
        flag(underpaid()).alias("is_underpaid"),
        flag(F.col("DAYS_INSTALMENT") >= F.lit(recent_days)).alias("is_recent_90d"),
    )


def installments_aggregates(p: DataFrame, recent_days: int = RECENT_DAYS) -> list[Column]:
    """The aggregate expressions of the client features, over cleaned rows."""
    dpd = days_past_due()
    recent = F.col("DAYS_INSTALMENT") >= F.lit(recent_days)
    return [
        zero_if_null(F.avg(dpd)).cast("double").alias("INST_DPD_MEAN"),
        zero_if_null(F.max(dpd)).alias("INST_DPD_MAX"),
        F.avg(flag(dpd > 0)).alias("INST_LATE_RATIO"),
        F.avg(flag(dpd > LATE_DAYS)).alias("INST_DPD_30_RATIO"),
        F.coalesce(F.avg(payment_ratio()), F.lit(0.0)).alias("INST_PAYMENT_RATIO_MEAN"),
        F.coalesce(F.min(payment_ratio()), F.lit(0.0)).alias("INST_PAYMENT_RATIO_MIN"),
        F.avg(flag(underpaid())).alias("INST_LOW_PAYMENT_RATIO"),
        F.coalesce(F.avg(F.when(recent, dpd)), F.lit(0.0)).alias("INST_RECENT_DPD_MEAN_90D"),
        F.coalesce(F.avg(F.when(recent, flag(dpd > 0))), F.lit(0.0)).alias("INST_RECENT_LATE_RATIO_90D"),
        F.coalesce(
            nan_to_null(F.regr_slope(dpd.cast("double"), F.col("DAYS_INSTALMENT").cast("double"))),
            F.lit(0.0),
        ).alias("INST_DPD_TREND"),
    ]


def installments_features(installments: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Roll payments up to 10 lateness, payment-ratio, recent and trend
    features per client (``SK_ID_CURR``).

    Every row counts, part-payments and repeats included; a condition on a
    missing value is false but the row stays in the shares.  The trend is
    the least-squares slope of delay on due day over rows having both,
    computed by the built-in ``regr_slope`` aggregate (order-free and
    mergeable, so it runs in the same single hash aggregate).  Undefined
    values give 0; no output is null.
    """
    p = installment_rows(installments).where(F.col("SK_ID_CURR").isNotNull())
    return p.groupBy("SK_ID_CURR").agg(*installments_aggregates(p, recent_days))


def installment_settlement(installments: DataFrame) -> DataFrame:
    """One row per scheduled repayment (loan and number): what was due, paid and is still owed, and when it was settled.

    Part payments are added up by day; ``settled_day`` is the first day on which the
    payments so far cover the greatest amount due.  Repeated rows count once, payments
    without a day count as paid but settle nothing, and null keys are values of their own.
    """
    key = ["SK_ID_PREV", "NUM_INSTALMENT_NUMBER"]
    rows = installments.withColumns({c: nan_to_null(c) for c in ("AMT_INSTALMENT", "AMT_PAYMENT", "NUM_INSTALMENT_VERSION")}).distinct()
    days = rows.groupBy(*key, "DAYS_ENTRY_PAYMENT").agg(
        F.min("DAYS_INSTALMENT").alias("due_day"),
        F.max("AMT_INSTALMENT").alias("amount_due"),
        F.count("AMT_PAYMENT").alias("payments"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("paid"),
    )
    repayment = Window.partitionBy(*key)
    dated = F.when(F.col("DAYS_ENTRY_PAYMENT").isNotNull(), F.col("paid"))
    so_far = F.sum(dated).over(repayment.orderBy("DAYS_ENTRY_PAYMENT"))
    covered = so_far >= F.max("amount_due").over(repayment) - F.lit(1e-9)
    totals = days.withColumn("covered", covered).groupBy(*key).agg(
        F.min("due_day").alias("due_day"),
        F.max("amount_due").alias("amount_due"),
        F.sum("payments").alias("payments"),
        F.sum("paid").alias("amount_paid"),
        F.min(F.when(F.col("covered"), F.col("DAYS_ENTRY_PAYMENT"))).alias("settled_day"),
    )
    owed = F.col("amount_due") - F.col("amount_paid")
    late = F.col("settled_day") - F.col("due_day")
    return totals.select(
        *key, "due_day", "amount_due", "payments", "amount_paid",
        F.when(owed.isNotNull(), F.greatest(F.round(owed, 2), F.lit(0.0))).alias("shortfall"),
        "settled_day",
        F.when(late.isNotNull(), F.greatest(late, F.lit(0))).cast("bigint").alias("dpd"),
    )
