"""Earlier applications with the same lender, rolled up per client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions import div_or_zero, flag, nan_to_null, zero_if_null
from riskfold.sources.tables import require_builder_columns, typed

PREVIOUS_APPLICATION_FEATURE_COLUMNS = [
    "PREV_APP_COUNT",
    "PREV_APPROVED_COUNT",
    "PREV_REFUSED_COUNT",
    "PREV_DAYS_DECISION_MOST_RECENT",
    "PREV_DAYS_DECISION_OLDEST",
    "PREV_LAST_1Y_APP_COUNT",
    "PREV_AMT_CREDIT_MEAN",
    "PREV_AMT_CREDIT_MAX",
    "PREV_AMT_APPLICATION_MEAN",
    "PREV_AMT_ANNUITY_MEAN",
    "PREV_CNT_PAYMENT_MEAN",
    "PREV_CNT_PAYMENT_MAX",
    "PREV_CREDIT_TO_APPLICATION_RATIO_MEAN",
    "PREV_CREDIT_MINUS_APPLICATION_MEAN",
    "PREV_APPROVAL_RATIO",
    "PREV_REFUSED_RATIO",
    "PREV_HAS_REFUSED_FLAG",
    "PREV_DAYS_DECISION_SPAN",
]

# Decision outcomes counted by the features; compared exactly.
APPROVED = "Approved"
REFUSED = "Refused"
# A decision after this day offset counts as made in the last year.
RECENT_DAYS = -365
# Per-application partials that add up to the client's.
SUMMED = ["rows", "ap", "rf", "last_1y", "ratio_sum"] + [
    f"{n}_{k}" for n in ("credit", "app", "annuity", "cnt", "diff") for k in ("sum", "n")
]

_COLUMNS = [
    "SK_ID_CURR",
    "SK_ID_PREV",
    "NAME_CONTRACT_STATUS",
    "DAYS_DECISION",
    "AMT_APPLICATION",
    "AMT_CREDIT",
    "AMT_ANNUITY",
    "CNT_PAYMENT",
]


def previous_application_rows(previous_application: DataFrame) -> DataFrame:
    """Typed rows, NaN amounts read as missing; rows without a client kept."""
    require_builder_columns(previous_application, "previous_application_features")
    p = typed(previous_application, "previous_application", _COLUMNS)
    return p.select(
        "SK_ID_CURR",
        "SK_ID_PREV",
        "NAME_CONTRACT_STATUS",
        "DAYS_DECISION",
        *[nan_to_null(c).alias(c) for c in ("AMT_APPLICATION", "AMT_CREDIT", "AMT_ANNUITY", "CNT_PAYMENT")],
    )


def credit_to_application(credit: str | Column = "AMT_CREDIT", app: str | Column = "AMT_APPLICATION") -> Column:
    """Granted over requested; 0 when undefined (zero request or a missing side)."""
    return div_or_zero(credit, app)


def previous_application_row_signals(previous_application: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Each earlier application with its status flags and granted-versus-requested
    measures; every row kept, including rows without a client key."""
    p = previous_application_rows(previous_application)
    return p.select(
        "SK_ID_PREV",
        "SK_ID_CURR",
        flag(F.col("NAME_CONTRACT_STATUS") == F.lit(APPROVED)).alias("is_approved"),
        flag(F.col("NAME_CONTRACT_STATUS") == F.lit(REFUSED)).alias("is_refused"),
        flag(F.col("DAYS_DECISION") > F.lit(recent_days)).alias("is_last_1y"),
        credit_to_application().alias("credit_to_application"),
        (F.col("AMT_CREDIT") - F.col("AMT_APPLICATION")).alias("credit_minus_application"),
    )


def application_aggregates(recent_days: int = RECENT_DAYS) -> list[Column]:
    """Mergeable per (client, application) aggregates: counts, extremes and
    the sums and non-null counts behind every mean."""
    approved = flag(F.col("NAME_CONTRACT_STATUS") == F.lit(APPROVED))
    refused = flag(F.col("NAME_CONTRACT_STATUS") == F.lit(REFUSED))
    diff = F.col("AMT_CREDIT") - F.col("AMT_APPLICATION")
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.sum(approved).alias("ap"),
        F.sum(refused).alias("rf"),
        F.max("DAYS_DECISION").alias("dd_max"),
        F.min("DAYS_DECISION").alias("dd_min"),
        F.sum(flag(F.col("DAYS_DECISION") > F.lit(recent_days))).alias("last_1y"),
        F.max("AMT_CREDIT").alias("credit_max"),
        F.max("CNT_PAYMENT").alias("cnt_max"),
        F.sum(credit_to_application()).alias("ratio_sum"),
    ]
    for name, c in (
        ("credit", F.col("AMT_CREDIT")),
        ("app", F.col("AMT_APPLICATION")),
        ("annuity", F.col("AMT_ANNUITY")),
        ("cnt", F.col("CNT_PAYMENT")),
        ("diff", diff),
    ):
        aggs += [F.sum(c).alias(f"{name}_sum"), F.count(c).alias(f"{name}_n")]
    return aggs


def previous_application_partials(previous_application: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Per (client, application) partial aggregates of the client features."""
    p = previous_application_rows(previous_application).where(F.col("SK_ID_CURR").isNotNull())
    return p.groupBy("SK_ID_CURR", "SK_ID_PREV").agg(*application_aggregates(recent_days))


def previous_application_from_partials(partials: DataFrame) -> DataFrame:
    """Merge per-application partials into the 18 client features."""
    g = partials.groupBy("SK_ID_CURR").agg(
        F.count("SK_ID_PREV").alias("n"),
        F.max("dd_max").alias("dd_max"),
        F.min("dd_min").alias("dd_min"),
        F.max("credit_max").alias("credit_max"),
        F.max("cnt_max").alias("cnt_max"),
        *[F.sum(c).alias(c) for c in SUMMED],
    )
    return previous_application_finalize(g)


def previous_application_finalize(g: DataFrame) -> DataFrame:
    """Turn per-client aggregates into the 18 features."""

    def mean(name: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"{name}_sum"), F.col(f"{name}_n")), F.lit(0.0))

    return g.select(
        "SK_ID_CURR",
        F.col("n").alias("PREV_APP_COUNT"),
        F.col("ap").cast("bigint").alias("PREV_APPROVED_COUNT"),
        F.col("rf").cast("bigint").alias("PREV_REFUSED_COUNT"),
        zero_if_null("dd_max").alias("PREV_DAYS_DECISION_MOST_RECENT"),
        zero_if_null("dd_min").alias("PREV_DAYS_DECISION_OLDEST"),
        F.col("last_1y").cast("bigint").alias("PREV_LAST_1Y_APP_COUNT"),
        mean("credit").alias("PREV_AMT_CREDIT_MEAN"),
        F.coalesce("credit_max", F.lit(0.0)).alias("PREV_AMT_CREDIT_MAX"),
        mean("app").alias("PREV_AMT_APPLICATION_MEAN"),
        mean("annuity").alias("PREV_AMT_ANNUITY_MEAN"),
        mean("cnt").alias("PREV_CNT_PAYMENT_MEAN"),
        F.coalesce("cnt_max", F.lit(0.0)).alias("PREV_CNT_PAYMENT_MAX"),
        F.coalesce(F.try_divide(F.col("ratio_sum"), F.col("rows")), F.lit(0.0)).alias(
            "PREV_CREDIT_TO_APPLICATION_RATIO_MEAN"
        ),
        mean("diff").alias("PREV_CREDIT_MINUS_APPLICATION_MEAN"),
        div_or_zero("ap", "n").alias("PREV_APPROVAL_RATIO"),
        div_or_zero("rf", "n").alias("PREV_REFUSED_RATIO"),
        flag(F.col("rf") > 0).alias("PREV_HAS_REFUSED_FLAG"),
        zero_if_null(F.col("dd_max") - F.col("dd_min")).alias("PREV_DAYS_DECISION_SPAN"),
    )


def previous_application_features(previous_application: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Roll earlier applications up to 18 features per client (``SK_ID_CURR``).

    Approval and refusal counts are rows; the application count is distinct
    ``SK_ID_PREV``, so the ratios of the two may exceed 1 when rows repeat.
    The granted/requested ratio averages over all rows with undefined rows
    as 0, while the granted-minus-requested mean skips rows missing a side.
    Empty statistics give 0; no output is null.  Rows are first merged per
    (client, application), which turns the distinct count into a plain
    count and spreads the first shuffle over applications rather than
    clients; the second shuffle moves one small row per application.
    """
    return previous_application_from_partials(previous_application_partials(previous_application, recent_days))
