"""Exploration of the labelled applications and lookups into feature tables.

These are the numbers behind the usual first look at a credit portfolio:
class balance, category shares within each class, income by gender with
a confidence interval, default rates per category, column descriptions
and per-client feature cards.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The gender code that means "not stated"; excluded from income comparisons.
UNSTATED_GENDER = "XNA"
# Two-sided 95% normal quantile.
Z_95 = 1.96


def class_balance(application: DataFrame, target: str = "TARGET") -> DataFrame:
    """Rows per label value; a null label forms its own row."""
    return application.groupBy(target).agg(F.count(F.lit(1)).alias("count"))


def category_share(application: DataFrame, column: str, target: str = "TARGET") -> DataFrame:
    """Count and percentage of each category within each label class.

    The class total includes rows whose category is null, so a class's
    percentages may sum below 100; null categories are dropped only after
    the totals are taken.  The window runs over the small (class, category)
    count table, not over raw rows.
    """
    counts = application.groupBy(target, column).agg(F.count(F.lit(1)).alias("count"))
    class_total = F.sum("count").over(Window.partitionBy(target))
    return (
        counts.withColumn("pct", F.lit(100.0) * F.col("count") / class_total)
        .where(F.col(column).isNotNull())
        .select(target, column, "count", "pct")
    )


def group_mean_interval(
    df: DataFrame, by: str, value: str, exclude: Iterable[str] = (UNSTATED_GENDER,)
) -> DataFrame:
    """Mean of ``value`` per ``by`` group with a 95% normal interval.

    Rows with a null or excluded group are left out.  ``n`` counts non-null
    values; the standard deviation is the sample one (null below two
    values) and the interval is mean ± 1.96·sd/√n.
    """
    kept = df.where(F.col(by).isNotNull() & ~F.col(by).isin(list(exclude)))
    g = kept.groupBy(by).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean_income"),
        F.stddev_samp(value).alias("sd_raw"),
    )
    sd = F.when(F.col("n") >= 2, F.col("sd_raw"))
    half = F.lit(Z_95) * sd / F.sqrt(F.col("n"))
    return g.select(
        by,
        "n",
        "mean_income",
        sd.alias("sd_income"),
        (F.col("mean_income") - half).alias("ci_low"),
        (F.col("mean_income") + half).alias("ci_high"),
    )


def income_by_gender(application: DataFrame) -> DataFrame:
    """Mean declared income per gender (without 'XNA'), with a 95% interval."""
    return group_mean_interval(application, "CODE_GENDER", "AMT_INCOME_TOTAL")


def default_rate_by_category(
    application: DataFrame,
    columns: Sequence[str] = ("NAME_CONTRACT_TYPE", "CODE_GENDER"),
    target: str = "TARGET",
) -> DataFrame:
    """Default rate per value of each listed text column (null is a value).

    All columns are counted in one scan: each row is unpivoted into one
    (column, value) pair per column and the pairs are aggregated together.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    long = application.select(pairs.alias("p"), F.col(target).alias("t")).select("p.*", "t")
    g = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("t") == 1, 1).otherwise(0)).cast("bigint").alias("defaults"),
    )
    return g.withColumn("default_rate", F.col("defaults") / F.col("rows"))


class MissingDescriptionError(LookupError):
    """Raised when a requested (table, column) pair has no description."""


def describe_columns(dictionary: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Stored description of each requested (table, column) pair.

    Matching is exact: table names such as 'application_{train|test}.csv'
    are literals.  When several rows match, one description is kept.  A
    pair without any description fails the job, naming the pair.  The
    requested pairs are a small driver-side list, so they are joined as a
    broadcast side; the dictionary is never collected.
    """
    spark = dictionary.sparkSession
    wanted = spark.createDataFrame(list(pairs), "Table string, Row string")
    found = (
        dictionary.where(F.col("Description").isNotNull())
        .groupBy("Table", "Row")
        .agg(F.min("Description").alias("Description"))
    )
    result = F.broadcast(wanted).join(found, on=["Table", "Row"], how="left")
    missing = result.where(F.col("Description").isNull()).select("Table", "Row").collect()
    if missing:
        names = ", ".join(f"({r.Table!r}, {r.Row!r})" for r in missing)
        raise MissingDescriptionError(f"no description for: {names}")
    return result.select("Table", "Row", "Description")


def rows_of_clients(df: DataFrame, clients: Sequence[int], key: str = "SK_ID_CURR") -> DataFrame:
    """Rows whose client key is one of ``clients``; a null key never matches."""
    return df.where(F.col(key).isin(list(clients)))


def feature_card(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    clients: Sequence[int],
    key: str = "SK_ID_CURR",
) -> DataFrame:
    """Features of the listed clients as (client, table, feature, value) rows.

    Each feature table is filtered to the clients first, then every
    non-key column is unpivoted to a double value (flags become 0.0/1.0,
    null stays null).  Clients without a row in a table get no rows for it.
    """
    parts = []
    for name, table in tables.items():
        cols = [c for c in table.columns if c != key]
        subset = rows_of_clients(table, clients, key)
        parts.append(
            subset.select(
                F.col(key),
                F.lit(name).alias("feature_table"),
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(c).alias("feature_name"), F.col(c).cast("double").alias("value"))
                            for c in cols
                        ]
                    )
                ).alias("kv"),
            ).select(key, "feature_table", "kv.feature_name", "kv.value")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
