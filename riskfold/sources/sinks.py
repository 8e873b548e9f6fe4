"""Where jobs write, and how tables are replaced or upserted.

Output locations come from arguments or from the session's shared
checkpoint folder (``spark.checkpoint.dir``), which on a cluster is a
distributed file system path every executor can reach.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the session.  Only a local-mode session without one gets a
    fresh private folder (as in tests); a cluster session must configure
    ``spark.checkpoint.dir`` because executors cannot see a driver-local
    temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskfold-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Where a job on ``source_dir`` puts its tables if it isn't told: the same
    folder under ``spark.checkpoint.dir`` in every session, so that a rerun
    replaces them, and another one for every source folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(base, "riskfold-out", source, *parts)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder that no other run uses, under the session's shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written once and read back.

    That cuts the lineage, outlives lost executors and tells the planner the true size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    A rerun replaces the table; a run stopped midway leaves no success
    marker and the next run overwrites it, so the end state is the same.
    """
    # Static mode: the whole table is replaced, whatever the session default.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table, cutting the lineage."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def bucket_of(key: str, buckets: int) -> F.Column:
    """Stable hash bucket of a key, used to lay out upsertable tables."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
