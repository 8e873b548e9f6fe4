"""Outside-lender credit features: per client, per loan, and the loan frame.

* ``bureau_features``: 13 exposure, recency and overdue features per client.
* ``bureau_balance_features``: 7 delinquency features per outside loan,
  from its monthly status rows.
* ``bureau_loan_frame``: every bureau row with its loan's balance features
  and its client's bureau features attached.
* ``bureau_client_features``: the loan frame rolled up to 17 client features.

Each builder is one declarative plan of built-in aggregates; no Python
runs per row or per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions import (
    div_or_null,
    div_or_zero,
    flag,
    nan_to_null,
    parse_number,
    zero_if_null,
)
from riskfold.sources.tables import require_builder_columns, typed

BUREAU_FEATURE_COLUMNS = [
    "BUREAU_TOTAL_LOAN_COUNT",
    "BUREAU_ACTIVE_LOAN_COUNT",
    "BUREAU_CLOSED_LOAN_COUNT",
    "BUREAU_ACTIVE_LOAN_RATIO",
    "BUREAU_DAYS_CREDIT_MOST_RECENT",
    "BUREAU_DAYS_CREDIT_OLDEST",
    "BUREAU_DAYS_CREDIT_SPAN",
    "BUREAU_OVERDUE_LOAN_RATIO",
    "BUREAU_ACTIVE_AMT_CREDIT_SUM_DEBT_SUM",
    "BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM",
    "BUREAU_ACTIVE_DEBT_RATIO",
    "BUREAU_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MAX",
    "BUREAU_RECENT_1Y_LOAN_COUNT",
]

BUREAU_BALANCE_FEATURE_COLUMNS = [
    "BUREAU_BALANCE_RECORD_COUNT",
    "BUREAU_BALANCE_OLDEST_MONTH",
    "BUREAU_BALANCE_MOST_RECENT_MONTH",
    "BUREAU_BALANCE_DPD_MAX",
    "BUREAU_BALANCE_MONTH_SPAN",
    "BUREAU_BALANCE_DPD_RATIO",
    "BUREAU_BALANCE_HAS_POSITIVE_DPD",
]

LOAN_FRAME_COLUMNS = (
    ["SK_ID_CURR", "SK_ID_BUREAU"] + BUREAU_BALANCE_FEATURE_COLUMNS + BUREAU_FEATURE_COLUMNS
)

BUREAU_CLIENT_FEATURE_COLUMNS = [
    "SK_ID_BUREAU_COUNT",
    "BUREAU_BALANCE_DPD_MAX_MAX",
    "BUREAU_BALANCE_DPD_MAX_MEAN",
    "BUREAU_BALANCE_DPD_RATIO_MEAN",
    "BUREAU_BALANCE_DPD_RATIO_MAX",
    "BUREAU_BALANCE_HAS_POSITIVE_DPD_SUM",
    "BUREAU_BALANCE_HAS_POSITIVE_DPD_MEAN",
    "BUREAU_BALANCE_MONTH_SPAN_MEAN",
    "BUREAU_BALANCE_MONTH_SPAN_MAX",
    "BUREAU_DAYS_CREDIT_MOST_RECENT_MAX",
    "BUREAU_DAYS_CREDIT_MOST_RECENT_MIN",
    "BUREAU_BALANCE_OLDEST_MONTH_MAX",
    "BUREAU_BALANCE_OLDEST_MONTH_MIN",
    "BUREAU_BALANCE_MOST_RECENT_MONTH_MAX",
    "BUREAU_BALANCE_MOST_RECENT_MONTH_MIN",
    "BUREAU_BALANCE_DPD_RATIO_WEIGHTED_MEAN",
    "HAS_RECENT_DPD",
]

# Credit states counted by the features; compared exactly (case and spaces matter).
ACTIVE = "Active"
CLOSED = "Closed"
# A credit opened after this day offset counts as opened in the last year.
RECENT_DAYS = -365
# Client-level recent-delinquency flag: the column and bound it tests.
RECENT_DPD_COLUMN = "BUREAU_DAYS_CREDIT_MOST_RECENT"
RECENT_DPD_BOUND = -3


def status_level(status: str | Column = "STATUS") -> Column:
    """Arrears level of a monthly status: '0'..'5' read as numbers, letters null."""
    return nan_to_null(parse_number(status))


def bureau_rows(bureau: DataFrame) -> DataFrame:
    """Typed bureau rows with a client key, NaN amounts read as missing."""
    require_builder_columns(bureau, "bureau_features")
    b = typed(
        bureau,
        "bureau",
        [
            "SK_ID_CURR",
            "SK_ID_BUREAU",
            "CREDIT_ACTIVE",
            "DAYS_CREDIT",
            "AMT_CREDIT_SUM",
            "AMT_CREDIT_SUM_DEBT",
            "AMT_CREDIT_MAX_OVERDUE",
        ],
    ).where(F.col("SK_ID_CURR").isNotNull())
    return b.withColumns(
        {c: nan_to_null(c) for c in ("AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_MAX_OVERDUE")}
    )


def bureau_loan_aggregates(recent_days: int = RECENT_DAYS) -> list[Column]:
    """Mergeable per (client, loan) aggregates of bureau rows."""
    active = F.col("CREDIT_ACTIVE") == F.lit(ACTIVE)
    closed = F.col("CREDIT_ACTIVE") == F.lit(CLOSED)
    overdue = F.col("AMT_CREDIT_MAX_OVERDUE")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sum(flag(active)).alias("active_rows"),
        F.sum(flag(closed)).alias("closed_rows"),
        F.max("DAYS_CREDIT").alias("days_credit_max"),
        F.min("DAYS_CREDIT").alias("days_credit_min"),
        F.sum(flag(overdue > 0)).alias("overdue_rows"),
        F.sum(F.when(active, F.col("AMT_CREDIT_SUM_DEBT"))).alias("active_debt"),
        F.sum(F.when(active, F.col("AMT_CREDIT_SUM"))).alias("active_credit"),
        F.max(F.when(active, overdue)).alias("active_overdue_max"),
        F.max(flag(F.col("DAYS_CREDIT") > F.lit(recent_days))).alias("is_recent"),
    ]


def bureau_loan_partials(bureau: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Per (client, loan) partial aggregates from which every client feature
    of ``bureau_features`` can be merged.

    Pre-aggregating by loan turns the two distinct-loan counts into plain
    counts of these rows, so the plan needs no ``Expand`` and the first
    shuffle is spread over (client, loan), not over clients alone.
    """
    return bureau_rows(bureau).groupBy("SK_ID_CURR", "SK_ID_BUREAU").agg(*bureau_loan_aggregates(recent_days))


def bureau_features_from_partials(partials: DataFrame) -> DataFrame:
    """Merge per-loan partials into the 13 client features."""
    has_loan = F.col("SK_ID_BUREAU").isNotNull()
    g = partials.groupBy("SK_ID_CURR").agg(
        F.count("SK_ID_BUREAU").alias("n_loans"),
        F.sum("rows").alias("n_rows"),
        F.sum("active_rows").alias("n_active"),
        F.sum("closed_rows").alias("n_closed"),
        F.max("days_credit_max").alias("dc_max"),
        F.min("days_credit_min").alias("dc_min"),
        F.sum("overdue_rows").alias("n_overdue"),
        F.sum("active_debt").alias("debt"),
        F.sum("active_credit").alias("credit"),
        F.max("active_overdue_max").alias("overdue_max"),
        F.sum(F.when(has_loan, F.col("is_recent"))).alias("n_recent"),
    )
    return bureau_finalize(g)


def bureau_finalize(g: DataFrame) -> DataFrame:
    """Turn per-client aggregates into the 13 features."""
    return g.select(
        "SK_ID_CURR",
        F.col("n_loans").alias("BUREAU_TOTAL_LOAN_COUNT"),
        F.col("n_active").alias("BUREAU_ACTIVE_LOAN_COUNT"),
        F.col("n_closed").alias("BUREAU_CLOSED_LOAN_COUNT"),
        div_or_zero("n_active", F.col("n_active") + F.col("n_closed")).alias(
            "BUREAU_ACTIVE_LOAN_RATIO"
        ),
        zero_if_null("dc_max").alias("BUREAU_DAYS_CREDIT_MOST_RECENT"),
        zero_if_null("dc_min").alias("BUREAU_DAYS_CREDIT_OLDEST"),
        zero_if_null(F.col("dc_max") - F.col("dc_min")).alias("BUREAU_DAYS_CREDIT_SPAN"),
        div_or_zero("n_overdue", "n_rows").alias("BUREAU_OVERDUE_LOAN_RATIO"),
        F.coalesce("debt", F.lit(0.0)).alias("BUREAU_ACTIVE_AMT_CREDIT_SUM_DEBT_SUM"),
        F.coalesce("credit", F.lit(0.0)).alias("BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM"),
        div_or_zero("debt", "credit").alias("BUREAU_ACTIVE_DEBT_RATIO"),
        F.coalesce("overdue_max", F.lit(0.0)).alias("BUREAU_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MAX"),
        zero_if_null("n_recent").cast("bigint").alias("BUREAU_RECENT_1Y_LOAN_COUNT"),
    )


def bureau_features(bureau: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Roll outside credits up to 13 features per client (``SK_ID_CURR``).

    Rows without a client key are dropped and NaN counts as missing.  Row
    counts include repeated rows; loan counts are distinct ``SK_ID_BUREAU``.
    The active-loan ratio divides by active plus closed rows only, ratios
    with a zero or missing denominator are 0, and no output is null.
    """
    return bureau_features_from_partials(bureau_loan_partials(bureau, recent_days))


def balance_rows(bureau_balance: DataFrame) -> DataFrame:
    """Typed month rows with a loan key."""
    require_builder_columns(bureau_balance, "bureau_balance_features")
    bb = typed(bureau_balance, "bureau_balance", ["SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"])
    return bb.where(F.col("SK_ID_BUREAU").isNotNull())


def bureau_balance_aggregates() -> list[Column]:
    """Mergeable per-loan aggregates of month rows (also usable in a stream)."""
    level = status_level("STATUS")
    return [
        F.count("MONTHS_BALANCE").alias("n"),
        F.min("MONTHS_BALANCE").alias("m_min"),
        F.max("MONTHS_BALANCE").alias("m_max"),
        F.max(level).alias("level_max"),
        F.sum(flag(level > 0)).alias("n_pos"),
    ]


def bureau_balance_finalize(g: DataFrame) -> DataFrame:
    """Turn per-loan aggregates into the 7 loan features."""
    return g.select(
        "SK_ID_BUREAU",
        F.col("n").alias("BUREAU_BALANCE_RECORD_COUNT"),
        zero_if_null("m_min").alias("BUREAU_BALANCE_OLDEST_MONTH"),
        zero_if_null("m_max").alias("BUREAU_BALANCE_MOST_RECENT_MONTH"),
        F.coalesce("level_max", F.lit(0.0)).alias("BUREAU_BALANCE_DPD_MAX"),
        zero_if_null(F.col("m_max") - F.col("m_min")).alias("BUREAU_BALANCE_MONTH_SPAN"),
        div_or_zero("n_pos", "n").alias("BUREAU_BALANCE_DPD_RATIO"),
        flag(F.col("level_max") > 0).alias("BUREAU_BALANCE_HAS_POSITIVE_DPD"),
    )


def bureau_balance_features(bureau_balance: DataFrame) -> DataFrame:
    """Roll monthly statuses up to 7 delinquency features per loan (``SK_ID_BUREAU``).

    The arrears level is the status read as a number ('0' to '5'); 'C', 'X'
    and other text carry no level.  Every row counts, repeats included.
    The delinquent share divides rows with a positive level by rows with a
    month, so a null month can push it above 1.  No output is null.
    """
    g = balance_rows(bureau_balance).groupBy("SK_ID_BUREAU").agg(*bureau_balance_aggregates())
    return bureau_balance_finalize(g)


def bureau_loan_frame(
    bureau: DataFrame,
    loan_features: DataFrame | None = None,
    client_features: DataFrame | None = None,
    bureau_balance: DataFrame | None = None,
) -> DataFrame:
    """Attach loan and client bureau features to every bureau row.

    Repeated rows and rows without a client key stay; loans without month
    rows get null balance features; balance-only loans do not appear.
    Features are aggregated before joining, so each join matches one row
    per key on the feature side.  Catalyst prunes the feature columns a
    caller does not use.
    """
    if loan_features is None:
        if bureau_balance is None:
            raise ValueError("give loan_features or bureau_balance")
        loan_features = bureau_balance_features(bureau_balance)
    if client_features is None:
        client_features = bureau_features(bureau)
    keys = typed(bureau, "bureau", ["SK_ID_CURR", "SK_ID_BUREAU"])
    frame = keys.join(loan_features, on="SK_ID_BUREAU", how="left").join(
        client_features, on="SK_ID_CURR", how="left"
    )
    return frame.select(*LOAN_FRAME_COLUMNS)


def bureau_client_features(
    loan_frame: DataFrame,
    recent_column: str = RECENT_DPD_COLUMN,
    recent_bound: int = RECENT_DPD_BOUND,
) -> DataFrame:
    """Roll the loan frame up to 17 client features (``SK_ID_CURR``).

    Statistics skip nulls and stay null when every input is null, except
    the delinquent-loan sum (0) and the recent-delinquency flag (0/1).  The
    weighted delinquent share weights each loan's share by its month span
    and is null when the spans sum to 0.  ``HAS_RECENT_DPD`` is 1 when some
    row has ``recent_column >= recent_bound`` and a positive worst level;
    by default that column is the client's newest credit day offset.
    """
    lf = loan_frame.where(F.col("SK_ID_CURR").isNotNull())
    dpd_max = F.col("BUREAU_BALANCE_DPD_MAX")
    ratio = F.col("BUREAU_BALANCE_DPD_RATIO")
    span_ = F.col("BUREAU_BALANCE_MONTH_SPAN")
    both = ratio.isNotNull() & span_.isNotNull()
    recent = F.col(recent_column) >= F.lit(recent_bound)
    g = lf.groupBy("SK_ID_CURR").agg(
        F.count("SK_ID_BUREAU").alias("SK_ID_BUREAU_COUNT"),
        F.max(dpd_max).alias("BUREAU_BALANCE_DPD_MAX_MAX"),
        F.avg(dpd_max).alias("BUREAU_BALANCE_DPD_MAX_MEAN"),
        F.avg(ratio).alias("BUREAU_BALANCE_DPD_RATIO_MEAN"),
        F.max(ratio).alias("BUREAU_BALANCE_DPD_RATIO_MAX"),
        zero_if_null(F.sum("BUREAU_BALANCE_HAS_POSITIVE_DPD"))
        .cast("bigint")
        .alias("BUREAU_BALANCE_HAS_POSITIVE_DPD_SUM"),
        F.avg("BUREAU_BALANCE_HAS_POSITIVE_DPD").alias("BUREAU_BALANCE_HAS_POSITIVE_DPD_MEAN"),
        F.avg(span_).alias("BUREAU_BALANCE_MONTH_SPAN_MEAN"),
        F.max(span_).alias("BUREAU_BALANCE_MONTH_SPAN_MAX"),
        F.max("BUREAU_DAYS_CREDIT_MOST_RECENT").alias("BUREAU_DAYS_CREDIT_MOST_RECENT_MAX"),
        F.min("BUREAU_DAYS_CREDIT_MOST_RECENT").alias("BUREAU_DAYS_CREDIT_MOST_RECENT_MIN"),
        F.max("BUREAU_BALANCE_OLDEST_MONTH").alias("BUREAU_BALANCE_OLDEST_MONTH_MAX"),
        F.min("BUREAU_BALANCE_OLDEST_MONTH").alias("BUREAU_BALANCE_OLDEST_MONTH_MIN"),
        F.max("BUREAU_BALANCE_MOST_RECENT_MONTH").alias("BUREAU_BALANCE_MOST_RECENT_MONTH_MAX"),
        F.min("BUREAU_BALANCE_MOST_RECENT_MONTH").alias("BUREAU_BALANCE_MOST_RECENT_MONTH_MIN"),
        div_or_null(
            F.sum(F.when(both, ratio * span_)), F.sum(F.when(both, span_))
        ).alias("BUREAU_BALANCE_DPD_RATIO_WEIGHTED_MEAN"),
        F.max(flag(recent & (dpd_max > 0))).alias("HAS_RECENT_DPD"),
    )
    return g.select("SK_ID_CURR", *BUREAU_CLIENT_FEATURE_COLUMNS)


def bureau_client_features_from_parts(
    bureau: DataFrame,
    loan_features: DataFrame,
    recent_column: str = RECENT_DPD_COLUMN,
    recent_bound: int = RECENT_DPD_BOUND,
    weight: str | None = None,
    days_column: str = "DAYS_CREDIT",
) -> DataFrame:
    """The same 17 client features as ``bureau_client_features`` over the
    loan frame, planned with no join on the client key at all.

    Loan features are joined to bureau rows on the loan key and the rows
    are aggregated per client (partial aggregation collapses a client with
    very many loans before the shuffle).  The frame's client-level columns
    come from the client's bureau feature row, whose only column used here
    is the newest credit day: that is the maximum of ``days_column`` over
    the same rows, so it is computed in the same aggregate (0 when the
    client has no credit day), together with the recent-delinquency flag.

    With ``weight``, each input row stands for that many identical bureau
    rows (for example per (client, loan) row counts kept by a stream), and
    counts, sums and means are weighted accordingly; ``days_column`` then
    names the per-row newest credit day.
    """
    if weight is None:
        keys = typed(bureau, "bureau", ["SK_ID_CURR", "SK_ID_BUREAU", days_column]).withColumn("_w", F.lit(1))
    else:
        keys = bureau.select("SK_ID_CURR", "SK_ID_BUREAU", days_column, F.col(weight).alias("_w"))
    keys = keys.where(F.col("SK_ID_CURR").isNotNull()).withColumnRenamed(days_column, "_days")
    frame = keys.join(loan_features.select("SK_ID_BUREAU", *BUREAU_BALANCE_FEATURE_COLUMNS), "SK_ID_BUREAU", "left")
    client_level = recent_column in BUREAU_FEATURE_COLUMNS
    w = F.col("_w")
    dpd_max = F.col("BUREAU_BALANCE_DPD_MAX")
    ratio = F.col("BUREAU_BALANCE_DPD_RATIO")
    span_ = F.col("BUREAU_BALANCE_MONTH_SPAN")
    has_pos = F.col("BUREAU_BALANCE_HAS_POSITIVE_DPD")
    both = ratio.isNotNull() & span_.isNotNull()

    def weighted_mean(x: Column) -> Column:
        return div_or_null(F.sum(x * w), F.sum(F.when(x.isNotNull(), w)))

    recent_row = dpd_max > 0 if client_level else (F.col(recent_column) >= F.lit(recent_bound)) & (dpd_max > 0)
    g = frame.groupBy("SK_ID_CURR").agg(
        zero_if_null(F.sum(F.when(F.col("SK_ID_BUREAU").isNotNull(), w))).cast("bigint").alias("SK_ID_BUREAU_COUNT"),
        F.max(dpd_max).alias("BUREAU_BALANCE_DPD_MAX_MAX"),
        weighted_mean(dpd_max).alias("BUREAU_BALANCE_DPD_MAX_MEAN"),
        weighted_mean(ratio).alias("BUREAU_BALANCE_DPD_RATIO_MEAN"),
        F.max(ratio).alias("BUREAU_BALANCE_DPD_RATIO_MAX"),
        zero_if_null(F.sum(has_pos * w)).cast("bigint").alias("BUREAU_BALANCE_HAS_POSITIVE_DPD_SUM"),
        weighted_mean(has_pos.cast("double")).alias("BUREAU_BALANCE_HAS_POSITIVE_DPD_MEAN"),
        weighted_mean(span_.cast("double")).alias("BUREAU_BALANCE_MONTH_SPAN_MEAN"),
        F.max(span_).alias("BUREAU_BALANCE_MONTH_SPAN_MAX"),
        F.max("BUREAU_BALANCE_OLDEST_MONTH").alias("BUREAU_BALANCE_OLDEST_MONTH_MAX"),
        F.min("BUREAU_BALANCE_OLDEST_MONTH").alias("BUREAU_BALANCE_OLDEST_MONTH_MIN"),
        F.max("BUREAU_BALANCE_MOST_RECENT_MONTH").alias("BUREAU_BALANCE_MOST_RECENT_MONTH_MAX"),
        F.min("BUREAU_BALANCE_MOST_RECENT_MONTH").alias("BUREAU_BALANCE_MOST_RECENT_MONTH_MIN"),
        div_or_null(F.sum(F.when(both, ratio * span_ * w)), F.sum(F.when(both, span_ * w))).alias(
            "BUREAU_BALANCE_DPD_RATIO_WEIGHTED_MEAN"
        ),
        F.max(flag(recent_row)).alias("_recent_row"),
        zero_if_null(F.max("_days")).alias("_newest"),
    )
    if client_level:
        if recent_column != "BUREAU_DAYS_CREDIT_MOST_RECENT":
            raise ValueError(f"unsupported client-level recent column {recent_column}")
        has_recent = flag((F.col("_newest") >= F.lit(recent_bound)) & (F.col("_recent_row") == 1))
    else:
        has_recent = F.col("_recent_row")
    return g.select(
        "SK_ID_CURR",
        "SK_ID_BUREAU_COUNT",
        "BUREAU_BALANCE_DPD_MAX_MAX",
        "BUREAU_BALANCE_DPD_MAX_MEAN",
        "BUREAU_BALANCE_DPD_RATIO_MEAN",
        "BUREAU_BALANCE_DPD_RATIO_MAX",
        "BUREAU_BALANCE_HAS_POSITIVE_DPD_SUM",
        "BUREAU_BALANCE_HAS_POSITIVE_DPD_MEAN",
        "BUREAU_BALANCE_MONTH_SPAN_MEAN",
        "BUREAU_BALANCE_MONTH_SPAN_MAX",
        F.col("_newest").alias("BUREAU_DAYS_CREDIT_MOST_RECENT_MAX"),
        F.col("_newest").alias("BUREAU_DAYS_CREDIT_MOST_RECENT_MIN"),
        "BUREAU_BALANCE_OLDEST_MONTH_MAX",
        "BUREAU_BALANCE_OLDEST_MONTH_MIN",
        "BUREAU_BALANCE_MOST_RECENT_MONTH_MAX",
        "BUREAU_BALANCE_MOST_RECENT_MONTH_MIN",
        "BUREAU_BALANCE_DPD_RATIO_WEIGHTED_MEAN",
        has_recent.alias("HAS_RECENT_DPD"),
    )
