"""Feature matrix, class comparisons, rank buckets, the end-to-end build
and the default classifier."""

import os

import numpy as np
import pandas as pd
import pytest

from riskfold.operators import matrix as matrix_ops
from riskfold.operators.matrix import FEATURE_COLUMNS
from riskfold.plans import build
from riskfold.plans.reference_sql import feature_matrix_sql
from tests.helpers import assert_rows_close, duckdb_rows, spark_rows


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd_matrix(spark, odd_dir):
    return build.written_feature_matrix(spark, odd_dir, "test-matrix").toPandas()


def test_feature_matrix_matches_sql(spark, odd_dir):
    m = build.feature_matrix(spark, odd_dir)
    assert m.columns == ["SK_ID_CURR", "TARGET"] + FEATURE_COLUMNS
    assert len(FEATURE_COLUMNS) == 70
    cols_s, got = spark_rows(m, "SK_ID_CURR")
    cols_d, want = duckdb_rows(feature_matrix_sql(), odd_dir, "SK_ID_CURR")
    assert cols_s == cols_d
    assert_rows_close(got, want)


def test_feature_means_by_class(spark, odd_dir, odd_matrix):
    got = {(r.TARGET, r.feature_name): r for r in build.feature_means_by_class(spark, odd_dir).collect()}
    assert len(got) == 2 * 70
    for (target, name), r in got.items():
        vals = odd_matrix.loc[odd_matrix["TARGET"] == target, name].dropna().astype(float)
        assert r.clients == len(vals)
        if len(vals):
            assert r.mean_value == pytest.approx(vals.mean(), rel=1e-9, abs=1e-9)
        else:
            assert r.mean_value is None


def _brute_deciles(df: pd.DataFrame, name: str) -> dict:
    sub = df[["TARGET", name]].dropna()
    vals = sub[name].astype(float).to_numpy()
    n = len(vals)
    order = np.sort(vals)
    smaller = np.searchsorted(order, vals, side="left")
    bucket = 1 + np.floor(10 * smaller / n).astype(int)
    out = {}
    for b in sorted(set(bucket)):
        sel = bucket == b
        out[b] = (int(sel.sum()), vals[sel].min(), vals[sel].max(), int((sub["TARGET"].to_numpy()[sel] == 1).sum()))
    return out


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_default_rate_by_feature_decile(spark, odd_dir, odd_matrix, partitions):
    m = spark.createDataFrame(odd_matrix)
    feats = ["INST_LATE_RATIO", "BUREAU_ACTIVE_DEBT_RATIO", "POS_DPD_MAX"]
    rows = matrix_ops.default_rate_by_feature_decile(m, feats, partitions=partitions).collect()
    for f in feats:
        want = _brute_deciles(odd_matrix, f)
        got = {r.bucket: (r.clients, r.min_value, r.max_value, r.defaults) for r in rows if r.feature_name == f}
        assert got == want, f
        for r in rows:
            assert r.default_rate == pytest.approx(r.defaults / r.clients)


def test_credit_feature_build_is_rerunnable(spark, odd_dir, scratch_dir):
    first = {r.table_name: r.row_count for r in build.credit_feature_build(spark, odd_dir, scratch_dir).collect()}
    assert set(first) == set(build.BUILD_TABLES)
    snapshot = spark.read.parquet(os.path.join(scratch_dir, "installments_features")).toPandas()
    again = {r.table_name: r.row_count for r in build.credit_feature_build(spark, odd_dir, scratch_dir).collect()}
    assert first == again
    after = spark.read.parquet(os.path.join(scratch_dir, "installments_features")).toPandas()
    key = "SK_ID_CURR"
    pd.testing.assert_frame_equal(
        snapshot.sort_values(key).reset_index(drop=True), after.sort_values(key).reset_index(drop=True)
    )
    assert first["feature_matrix"] == 1200


def test_default_risk_scores(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.1")
    scores = build.default_risk_scores(spark, data_dir, out_dir=scratch_dir).toPandas()
    app = pd.read_parquet(os.path.join(data_dir, "application.parquet"))
    assert len(scores) == len(app) and scores["score"].notna().all()
    assert scores["score"].between(0, 1).all()
    merged = scores.merge(app[["SK_ID_CURR", "TARGET"]], on="SK_ID_CURR")
    hold = merged[merged["SK_ID_CURR"] % 5 == 0]
    pos = hold.loc[hold["TARGET"] == 1, "score"].to_numpy()
    neg = hold.loc[hold["TARGET"] == 0, "score"].to_numpy()
    assert len(pos) >= 100 and len(neg) >= 100
    # Mann-Whitney form of the ROC area, computed by brute force.
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert auc >= 0.62
    again = build.default_risk_scores(spark, data_dir, out_dir=scratch_dir + "-2").toPandas()
    pd.testing.assert_frame_equal(
        scores.sort_values("SK_ID_CURR").reset_index(drop=True), again.sort_values("SK_ID_CURR").reset_index(drop=True)
    )
