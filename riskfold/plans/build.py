"""The end-to-end feature build and the jobs that use the feature matrix.

``credit_feature_build`` reads the six source tables, validates every
input's required columns before running anything, writes the six feature
tables and the feature matrix, and reports their row counts.  Each table
is written once and later steps read the written table instead of
recomputing it: the client-level bureau step reuses the written loan and
client bureau tables, and the matrix joins the written client tables.
"""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import calibration, imbalance, outcomes, separation
from riskfold.operators import matrix as matrix_ops
from riskfold.operators.bureau import (
    bureau_balance_features,
    bureau_client_features_from_parts,
    bureau_features,
)
from riskfold.operators.installments import installments_features
from riskfold.operators.pos_cash import pos_cash_features
from riskfold.operators.previous_application import previous_application_features
from riskfold.operators.scoring import default_risk_scores as fit_and_score
from riskfold.operators.scoring import is_holdout
from riskfold.sources.sinks import output_dir, write_and_read, write_table
from riskfold.streaming.applications import store_model
from riskfold.sources.tables import REQUIRED_COLUMNS, read_raw, read_table, require_builder_columns, require_columns

log = logging.getLogger(__name__)

BUILD_TABLES = (
    "bureau_features",
    "bureau_balance_features",
    "bureau_client_features",
    "previous_application_features",
    "pos_cash_features",
    "installments_features",
    "feature_matrix",
)
# Feature columns ranked by default in the decile report.
DECILE_FEATURES = ("INST_LATE_RATIO", "BUREAU_ACTIVE_DEBT_RATIO")


def _validated_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Read every input by name and check all required columns up front."""
    raw = {t: read_raw(spark, source_dir, t) for t, _ in REQUIRED_COLUMNS.values()}
    for builder in REQUIRED_COLUMNS:
        require_builder_columns(raw[REQUIRED_COLUMNS[builder][0]], builder)
    app = read_raw(spark, source_dir, "application")
    require_columns(app, ["SK_ID_CURR", "TARGET"], "feature_matrix on application")
    raw["application"] = app
    return raw


def credit_feature_build(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write every feature table and the feature matrix.

    Returns one row per written table with its row count.  Each table is
    replaced, never appended, so a rerun, or a restart after a stop,
    leaves the same tables.
    """
    base = out_dir or output_dir(spark, source_dir, "credit_feature_build")
    src = _validated_sources(spark, source_dir)

    def path(name: str) -> str:
        return os.path.join(base, name)

    independent = {
        "bureau_features": lambda: bureau_features(src["bureau"]),
        "bureau_balance_features": lambda: bureau_balance_features(src["bureau_balance"]),
        "previous_application_features": lambda: previous_application_features(src["previous_application"]),
        "pos_cash_features": lambda: pos_cash_features(src["pos_cash_balance"]),
        "installments_features": lambda: installments_features(src["installments_payments"]),
    }
    # The five source-level tables do not depend on each other: submit their
    # jobs together so the scheduler can overlap them across the cluster.
    with ThreadPoolExecutor(max_workers=len(independent)) as pool:
        futures = {name: pool.submit(lambda n=name: write_and_read(independent[n](), path(n))) for name in independent}
        written: dict[str, DataFrame] = {name: f.result() for name, f in futures.items()}
    client_bureau = bureau_client_features_from_parts(src["bureau"], written["bureau_balance_features"])
    written["bureau_client_features"] = write_and_read(client_bureau, path("bureau_client_features"))
    app = read_table(spark, source_dir, "application", ["SK_ID_CURR", "TARGET"])
    written["feature_matrix"] = write_and_read(matrix_ops.feature_matrix(app, written), path("feature_matrix"))

    counts = [
        written[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in BUILD_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def bureau_rows(spark: SparkSession, source_dir: str, clients: Sequence[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Outside credits and their month rows; with ``clients``, only those of these clients."""
    bureau, balance = (read_table(spark, source_dir, *REQUIRED_COLUMNS[b]) for b in ("bureau_features", "bureau_balance_features"))
    if clients is None:
        return bureau, balance
    bureau = bureau.where(F.col("SK_ID_CURR").isin(list(clients)))
    return bureau, balance.join(bureau.select("SK_ID_BUREAU"), "SK_ID_BUREAU", "left_semi")


def client_feature_plans(spark: SparkSession, source_dir: str, clients: Sequence[int] | None = None) -> dict[str, DataFrame]:
    """The five client feature tables as lazy plans; with ``clients``, bureau tables hold these clients only."""
    def t(name: str) -> DataFrame:
        table, cols = REQUIRED_COLUMNS[name]
        return read_table(spark, source_dir, table, list(cols))

    bureau, balance = bureau_rows(spark, source_dir, clients)
    client_bureau = bureau_features(bureau)
    return {
        "bureau_features": client_bureau,
        "bureau_client_features": bureau_client_features_from_parts(
            bureau, bureau_balance_features(balance)
        ),
        "previous_application_features": previous_application_features(t("previous_application_features")),
        "pos_cash_features": pos_cash_features(t("pos_cash_features")),
        "installments_features": installments_features(t("installments_features")),
    }


def feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Application label and the 70 client features, one row per application."""
    app = read_table(spark, source_dir, "application", ["SK_ID_CURR", "TARGET"])
    return matrix_ops.feature_matrix(app, client_feature_plans(spark, source_dir))


def written_feature_matrix(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The feature matrix written once under the shared folder, for jobs
    that read it several times."""
    return write_and_read(feature_matrix(spark, source_dir), output_dir(spark, source_dir, name, "feature_matrix"))


def feature_means_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of every client feature for defaulting and other applications."""
    return matrix_ops.feature_means_by_class(feature_matrix(spark, source_dir))


def default_rate_by_feature_decile(
    spark: SparkSession, source_dir: str, features: Sequence[str] = DECILE_FEATURES
) -> DataFrame:
    """Default rate across ten rank buckets of chosen client features."""
    return matrix_ops.default_rate_by_feature_decile(feature_matrix(spark, source_dir), features)


def default_risk_scores(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the default classifier on non-hold-out clients, score every
    application, write the scores and a metrics file with the hold-out ROC
    area, and return the written scores."""
    base = out_dir or output_dir(spark, source_dir, "default_risk_scores")
    matrix = written_feature_matrix(spark, source_dir, "default_risk_scores")
    result = fit_and_score(matrix)
    scores = write_and_read(result.scores, os.path.join(base, "scores"))
    metrics = {
        "holdout_auc": result.holdout_auc,
        "holdout_positives": result.holdout_positives,
        "holdout_negatives": result.holdout_negatives,
    }
    log.info("default risk model hold-out: %s", metrics)
    metrics_row = spark.createDataFrame([(json.dumps(metrics),)], "value string")
    write_table(metrics_row.coalesce(1), os.path.join(base, "metrics"))
    return scores


def feature_selection(spark: SparkSession, source_dir: str, threshold: float = separation.REDUNDANT_CORRELATION) -> DataFrame:
    """Features worth giving to a default model: strong on their own and not repeating a stronger one."""
    return separation.feature_selection(written_feature_matrix(spark, source_dir, "feature_selection"), threshold=threshold)


def imbalance_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out quality of three ways to fit the classifier to the rare default class."""
    return imbalance.imbalance_comparison(written_feature_matrix(spark, source_dir, "imbalance_comparison"))


def feature_risk_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value ranges of every client feature whose default rates steadily rise or steadily fall."""
    return calibration.feature_risk_bins(written_feature_matrix(spark, source_dir, "feature_risk_bins"))


def feature_gap_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Difference of every client feature between defaulting and other clients, with a bootstrap interval."""
    return imbalance.feature_gap_intervals(written_feature_matrix(spark, source_dir, "feature_gap_intervals"))


def calibrated_default_scores(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Default scores with the default rate that clients with such scores really had.

    Also writes ``reliability``: predicted against actual default rates of the hold-out.
    """
    base = out_dir or output_dir(spark, source_dir, "calibrated_default_scores")
    scores = calibration.calibrated_scores(written_feature_matrix(spark, source_dir, "calibrated_default_scores"))
    scores = write_and_read(scores, os.path.join(base, "scores"))
    write_table(calibration.reliability(scores), os.path.join(base, "reliability"))
    return scores.drop("TARGET")


def store_scoring_model(spark: SparkSession, source_dir: str, out_dir: str) -> None:
    """Fits and stores the default classifier and the features of all clients, for scoring arriving applications."""
    tables = {name: write_and_read(df, os.path.join(out_dir, name)) for name, df in client_feature_plans(spark, source_dir).items()}
    app = read_table(spark, source_dir, "application", ["SK_ID_CURR", "TARGET"])
    clients = reduce(DataFrame.union, (t.select("SK_ID_CURR") for t in tables.values())).distinct()
    everyone = matrix_ops.feature_matrix(clients.withColumn("TARGET", F.lit(None).cast("int")), tables)
    store_model(matrix_ops.feature_matrix(app, tables), everyone, out_dir)


def approval_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each approval rate would have meant for the held-out applications."""
    scores = default_risk_scores(spark, source_dir, output_dir(spark, source_dir, "approval_cutoffs"))
    app = read_table(spark, source_dir, "application", ["SK_ID_CURR", "TARGET", "AMT_CREDIT"])
    return outcomes.approval_cutoffs(scores.where(is_holdout()).join(app, "SK_ID_CURR"))
