"""Data profiling: shapes, ranges and narrowest types, missing values,
category frequencies, status codes and repeated rows.

Every profile scans each table once with one aggregate holding all its
columns' statistics, then unpivots the single result row into long form,
so the cost is one pass per table however many columns it has.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.operators.bureau import status_level

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)

# Strict bounds for integer narrowing: a column fits a type when its min is
# above the type's minimum and its max below the type's maximum, so 127 or
# -128 already needs smallint.
INTEGER_BOUNDS = (
    ("tinyint", -128, 127),
    ("smallint", -32768, 32767),
    ("int", -2147483648, 2147483647),
)
# Largest finite single-precision float.
FLOAT_MAX = 3.4028235e38


def _stack(pairs: list[Column]) -> Column:
    return F.explode(F.array(*pairs))


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of each table (repeats included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_columns(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if isinstance(f.dataType, INTEGER_TYPES + FLOAT_TYPES)]


def narrow_type_expr(min_c: Column, max_c: Column, type_name: str, is_integer: bool) -> Column:
    """SQL type name of the narrowest type holding [min, max] (strict bounds)."""
    if is_integer:
        expr = F.when(min_c.isNull(), F.lit(type_name))
        for name, lo, hi in INTEGER_BOUNDS:
            expr = expr.when((min_c > lo) & (max_c < hi), F.lit(name))
        return expr.otherwise(F.lit("bigint"))
    return (
        F.when(min_c.isNull(), F.lit(type_name))
        .when((min_c > -FLOAT_MAX) & (max_c < FLOAT_MAX), F.lit("float"))
        .otherwise(F.lit("double"))
    )


def numeric_ranges(df: DataFrame, table_name: str) -> DataFrame:
    """One row per numeric column: min and max as doubles (nulls and NaN
    skipped) and the narrowest type that would hold the range."""
    fields = numeric_columns(df)
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, min_value double, max_value double, narrow_type string"
        )
    aggs = []
    for f in fields:
        c = F.col(f.name)
        if isinstance(f.dataType, FLOAT_TYPES):
            c = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
        aggs += [F.min(c).cast("double").alias(f"min__{f.name}"), F.max(c).cast("double").alias(f"max__{f.name}")]
    one = df.agg(*aggs)
    rows = _stack(
        [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"min__{f.name}").alias("min_value"),
                F.col(f"max__{f.name}").alias("max_value"),
                narrow_type_expr(
                    F.col(f"min__{f.name}"),
                    F.col(f"max__{f.name}"),
                    f.dataType.simpleString(),
                    isinstance(f.dataType, INTEGER_TYPES),
                ).alias("narrow_type"),
            )
            for f in fields
        ]
    )
    return one.select(rows.alias("r")).select(F.lit(table_name).alias("table_name"), "r.*")


def numeric_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([numeric_ranges(df, name) for name, df in tables.items()])


def narrow_types(df: DataFrame, floats: bool = False) -> DataFrame:
    """Cast each integer column to the narrowest type its range allows.

    The ranges come from one aggregate pass (a single small row reaches the
    driver); text columns are untouched and floating columns stay double
    unless ``floats`` is set, which casts those within float range to
    float (lossy).  Values do not change for integer columns.
    """
    profile = {r.column_name: r.narrow_type for r in numeric_ranges(df, "t").collect()}
    out = []
    for f in df.schema.fields:
        target = profile.get(f.name)
        if target is None or (isinstance(f.dataType, FLOAT_TYPES) and not floats):
            out.append(F.col(f.name))
        else:
            out.append(F.col(f.name).cast(target).alias(f.name))
    return df.select(*out)


def column_null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls and NaNs per column, with the missing share of all rows."""
    aggs = [F.count(F.lit(1)).alias("rows__")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.sum(flag_expr(c.isNull())).alias(f"nulls__{f.name}"))
        if isinstance(f.dataType, FLOAT_TYPES):
            aggs.append(F.sum(flag_expr(F.isnan(c))).alias(f"nans__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"nans__{f.name}"))
    one = df.agg(*aggs)
    rows = _stack(
        [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.coalesce(F.col(f"nulls__{f.name}"), F.lit(0)).cast("bigint").alias("nulls"),
                F.coalesce(F.col(f"nans__{f.name}"), F.lit(0)).cast("bigint").alias("nans"),
            )
            for f in df.schema.fields
        ]
    )
    return one.select(F.col("rows__").alias("rows"), rows.alias("r")).select(
        F.lit(table_name).alias("table_name"),
        "r.column_name",
        "rows",
        "r.nulls",
        "r.nans",
        F.try_divide(F.col("r.nulls") + F.col("r.nans"), F.col("rows")).alias("missing_share"),
    )


def flag_expr(p: Column) -> Column:
    return F.when(p, 1).otherwise(0)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([column_null_profile(df, name) for name, df in tables.items()])


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def category_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per (table, text column, value); null is its own value.

    Text columns are unpivoted to (column, value) pairs inside the scan
    stage and counted with map-side partial aggregation, so only one row
    per distinct value and task is shuffled.
    """
    parts = []
    for name, df in tables.items():
        cols = text_columns(df)
        if not cols:
            continue
        pairs = _stack([F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
        parts.append(df.select(F.lit(name).alias("table_name"), pairs.alias("p")).select("table_name", "p.*"))
    long = _union(parts)
    return long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def status_code_profile(bureau_balance: DataFrame) -> DataFrame:
    """Each distinct monthly status with its row count and parsed arrears level."""
    return (
        bureau_balance.groupBy("STATUS")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("STATUS", "rows", status_level("STATUS").alias("level"))
    )


def duplicate_row_report(df: DataFrame, table_name: str, key: str | None = None) -> DataFrame:
    """Exact repeated rows and keys carried by conflicting rows.

    Distinct rows are counted by grouping on every column (null equals
    null; Spark normalises NaN so NaN equals NaN).  Partial aggregation
    collapses copies before the shuffle, so a heavily repeated row costs
    one shuffled record per task.  ``conflicting_keys`` counts non-null
    key values carried by two or more distinct rows.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    if key is None:
        g = distinct_rows.agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).withColumn("conflicting_keys", F.lit(None).cast("bigint"))
    else:
        per_key = distinct_rows.groupBy(key).agg(
            F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions")
        )
        g = per_key.agg(
            F.sum("copies").alias("rows"),
            F.sum("versions").alias("distinct_rows"),
            F.sum(flag_expr(F.col(key).isNotNull() & (F.col("versions") > 1))).cast("bigint").alias(
                "conflicting_keys"
            ),
        )
    return g.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("distinct_rows"), F.lit(0)))
        .cast("bigint")
        .alias("repeated_rows"),
        F.col("conflicting_keys"),
    )
