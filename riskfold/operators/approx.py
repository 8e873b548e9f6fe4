"""Approximate statistics for sizing and monitoring dashboards.

Sketch-based aggregates (HyperLogLog sketches for distinct counts,
Greenwald-Khanna summaries for quantiles) have bounded, mergeable
buffers, so they run as ordinary partial/final aggregates and never
gather a column or a key's rows in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.functions import nan_to_null

# log2 of the register count of the HyperLogLog sketches (2^14 registers,
# about 0.8% relative standard error, so a 5% bound is six deviations
# away).  The sketches keep a compact list of hashed coupons while the
# count is small, so small per-client counts are near exact and their
# buffers stay a few bytes; only large groups grow to the full 16 KB.
SKETCH_LG_K = 14
# Quantile summary accuracy: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10000
DEFAULT_QUANTILES = (0.5, 0.9, 0.99)


def distinct_estimate(c: str | Column) -> Column:
    """Estimated number of distinct non-null values (an aggregate)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K)).cast("double")


def approx_distinct_clients(tables: Mapping[str, DataFrame], key: str = "SK_ID_CURR") -> DataFrame:
    """Estimated distinct non-null client keys per table."""
    parts = [
        df.agg(distinct_estimate(key).alias("approx_clients")).select(
            F.lit(name).alias("table_name"), "approx_clients"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_amount_quantiles(
    columns: Mapping[tuple[str, str], DataFrame], quantiles: Sequence[float] = DEFAULT_QUANTILES
) -> DataFrame:
    """Approximate quantiles of money columns, NaN and null skipped.

    ``columns`` maps (table, column) to the table holding that column.
    """
    parts = []
    for (table, column), df in columns.items():
        q = F.percentile_approx(nan_to_null(column), list(quantiles), QUANTILE_ACCURACY)
        parts.append(
            df.agg(q.alias("values")).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.explode(
                    F.arrays_zip(
                        F.array(*[F.lit(float(x)) for x in quantiles]).alias("q"), F.col("values").alias("value")
                    )
                ).alias("z"),
            ).select(
                "table_name", "column_name", F.col("z.q").alias("q"), F.col("z.value").cast("double").alias("value")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull())


def approx_bureau_loan_count(bureau: DataFrame, recent_days: int = -365) -> DataFrame:
    """Estimated distinct outside loans per client, overall and in the last year."""
    b = bureau.where(F.col("SK_ID_CURR").isNotNull())
    recent_loan = F.when(F.col("DAYS_CREDIT") > F.lit(recent_days), F.col("SK_ID_BUREAU"))
    return b.groupBy("SK_ID_CURR").agg(
        distinct_estimate("SK_ID_BUREAU").alias("approx_loans"),
        F.coalesce(distinct_estimate(recent_loan), F.lit(0.0)).alias("approx_recent_loans"),
    )
