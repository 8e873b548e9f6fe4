"""The client feature matrix and the analyses built on it.

The matrix is the application table left-joined with the five client
feature tables on ``SK_ID_CURR``.  Every feature table holds one row per
client and comes out of an aggregate already hash-partitioned by the
client key, so the joins are one-to-one and need no skew handling; clients
without history keep nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.operators.bureau import BUREAU_CLIENT_FEATURE_COLUMNS, BUREAU_FEATURE_COLUMNS
from riskfold.operators.installments import INSTALLMENTS_FEATURE_COLUMNS
from riskfold.operators.pos_cash import POS_CASH_FEATURE_COLUMNS
from riskfold.operators.previous_application import PREVIOUS_APPLICATION_FEATURE_COLUMNS
from riskfold.operators.ranks import running_totals

# Feature tables of the matrix, in column order.
MATRIX_TABLES: dict[str, list[str]] = {
    "bureau_features": BUREAU_FEATURE_COLUMNS,
    "bureau_client_features": BUREAU_CLIENT_FEATURE_COLUMNS,
    "previous_application_features": PREVIOUS_APPLICATION_FEATURE_COLUMNS,
    "pos_cash_features": POS_CASH_FEATURE_COLUMNS,
    "installments_features": INSTALLMENTS_FEATURE_COLUMNS,
}
FEATURE_COLUMNS: list[str] = [c for cols in MATRIX_TABLES.values() for c in cols]


def feature_matrix(application: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per application: ``SK_ID_CURR``, ``TARGET`` and the 70 client
    features (nulls where a client has no history in a source)."""
    out = application.select("SK_ID_CURR", "TARGET")
    for name, cols in MATRIX_TABLES.items():
        out = out.join(tables[name].select("SK_ID_CURR", *cols), on="SK_ID_CURR", how="left")
    return out.select("SK_ID_CURR", "TARGET", *FEATURE_COLUMNS)


def feature_means_by_class(matrix: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per label value and feature: clients with a value and their mean.

    All features are aggregated in one pass grouped by label (two groups),
    then the tiny result is unpivoted; no per-feature explode of the matrix.
    """
    aggs = []
    for f in features:
        v = F.col(f).cast("double")
        aggs += [F.count(v).alias(f"n__{f}"), F.avg(v).alias(f"m__{f}")]
    wide = matrix.groupBy("TARGET").agg(*aggs)
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature_name"),
                    F.col(f"n__{f}").alias("clients"),
                    F.col(f"m__{f}").alias("mean_value"),
                )
                for f in features
            ]
        )
    )
    return wide.select("TARGET", pairs.alias("p")).select("TARGET", "p.*")


def default_rate_by_feature_decile(
    matrix: DataFrame, features: Sequence[str], buckets: int = 10, partitions: int | None = None
) -> DataFrame:
    """Default rate across rank buckets of each listed feature.

    For each feature, rows with a value get bucket ``1 + floor(buckets * s / N)``
    where ``s`` counts rows with a strictly smaller value (ties share a
    bucket); it comes from distributed running totals over the distinct values.
    ``partitions`` defaults to the session's shuffle partition count, so the split
    grows with the cluster setting.
    """
    long = matrix.select(
        F.col("TARGET"),
        F.explode(
            F.array(
                *[F.struct(F.lit(f).alias("feature_name"), F.col(f).cast("double").alias("value")) for f in features]
            )
        ).alias("p"),
    ).select("p.feature_name", "p.value", "TARGET")
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = long.groupBy("feature_name", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("TARGET") == 1, 1).otherwise(0)).alias("d"),
    )
    ranked = running_totals(counts, "feature_name", "value", ["n"], partitions)
    bucketed = ranked.withColumn(
        "bucket", (F.lit(1) + F.floor(F.lit(buckets) * F.col("n_before") / F.col("n_total"))).cast("int")
    )
    g = bucketed.groupBy("feature_name", "bucket").agg(
        F.sum("n").cast("bigint").alias("clients"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("d").cast("bigint").alias("defaults"),
    )
    return g.withColumn("default_rate", F.col("defaults") / F.col("clients"))
