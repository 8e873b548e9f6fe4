"""Scores loan applications as they arrive, with a stored model and stored client features.

Features and model are prepared beforehand and stay as they are while the stream runs, so
a score depends on the client alone.  Each arriving row is joined with the stored features
and appended by Spark's file sink, whose log of committed batches and the checkpoint make a
stop and restart neither lose nor repeat rows.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.matrix import FEATURE_COLUMNS
from riskfold.operators.scoring import fit_classifier, is_holdout, model_inputs, with_score
from riskfold.sources.sinks import write_table
from riskfold.streaming.features import FILES_PER_BATCH, read_arriving


def store_model(matrix: DataFrame, features: DataFrame, path: str) -> None:
    """Fits the default classifier to ``matrix`` without its hold-out, and stores it with the client ``features``.

    ``features`` has one row for each client with any history, also for clients who
    have not applied yet.
    """
    inputs, names = model_inputs(matrix)
    fit_classifier(inputs.where(~is_holdout()), names).write().overwrite().save(os.path.join(path, "model"))
    write_table(features.select("SK_ID_CURR", *FEATURE_COLUMNS), os.path.join(path, "client_features"))


def score_arriving_applications(
    spark: SparkSession, source: str, stored: str, out_path: str, checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Appends a score for every application that has arrived, then stops; rerun to continue.

    Returns the table of scores so far: ``SK_ID_CURR`` and ``score``.
    """
    model = PipelineModel.load(os.path.join(stored, "model"))
    features = spark.read.parquet(os.path.join(stored, "client_features"))
    arriving = read_arriving(spark, source, "application", files_per_batch).select("SK_ID_CURR", F.lit(None).cast("int").alias("TARGET"))
    inputs, _ = model_inputs(arriving.join(features, "SK_ID_CURR", "left"))
    (
        with_score(model, inputs)
        .drop("TARGET")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.parquet(out_path)
