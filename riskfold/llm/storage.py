"""Intermediate tables in the shared folder, and joins with small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.sources.sinks import scratch_path, written

__all__ = ["scratch_path", "with_size_check", "written"]


def with_size_check(keys: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``keys`` (a written table of a few numbers a row), broadcast if it has at most ``rows`` rows.

    Beyond that the join it is used in shuffles both sides.
    """
    return F.broadcast(keys) if keys.count() <= rows else keys
