"""Exact running totals over ordered values, without a global sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfold.sources.sinks import shared_dir


def running_totals(counts: DataFrame, group: str, value: str, columns: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``counts`` with ``<column>_before`` and ``<column>_total`` for each listed column.

    ``counts`` has one row per (group, value).  ``_before`` sums the column over the
    group's smaller values, ``_total`` over all of them.  Rows are partitioned by value
    range; each range's total becomes an offset in a small table, and a window adds the
    rest within the range, so no task holds more than one range.  ``partitions``
    defaults to the session's shuffle partitions.
    """
    spark = counts.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(partitions, group, value).withColumn("part", F.spark_partition_id())
    # Fix the partition ids by writing them once to the shared checkpoint
    # folder; recomputing the range split later could otherwise renumber.
    shared_dir(spark)
    ranged = ranged.checkpoint(eager=True)

    def before(column: str, window: Window) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = ranged.groupBy(group, "part").agg(*(F.sum(c).alias(c) for c in columns))
    by_part, whole = Window.partitionBy(group).orderBy("part"), Window.partitionBy(group)
    offsets = parts.select(group, "part", *(before(c, by_part).alias(f"{c}_offset") for c in columns), *(F.sum(c).over(whole).alias(f"{c}_total") for c in columns))
    in_part = Window.partitionBy(group, "part").orderBy(value)
    local = ranged.withColumns({f"{c}_local": before(c, in_part) for c in columns})
    out = local.join(offsets, [group, "part"]).withColumns({f"{c}_before": F.col(f"{c}_offset") + F.col(f"{c}_local") for c in columns})
    return out.select(*counts.columns, *(f"{c}_{end}" for c in columns for end in ("before", "total")))
