"""Session settings suited to the feature jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Adaptive execution re-plans joins and
# shuffles from runtime sizes (broadcasting a side only when its measured
# size is small, splitting skewed partitions, coalescing tiny ones).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    master: str | None = None, app_name: str = "riskfold", conf: dict[str, str] | None = None
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
