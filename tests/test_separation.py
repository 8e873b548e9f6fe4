"""Class separation, drift, risk bins and calibrated scores against plain Python."""

import os

import numpy as np
import pandas as pd
import pytest

from riskfold.operators import calibration, imbalance, separation
from riskfold.operators.matrix import FEATURE_COLUMNS
from riskfold.plans import build
from riskfold.streaming import applications


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def matrix(spark, source):
    return build.written_feature_matrix(spark, source, "test-separation")


@pytest.fixture(scope="module")
def values(matrix):
    return matrix.toPandas().astype({f: float for f in FEATURE_COLUMNS}).round(6)


def area(a, b):
    return np.mean([(x > b).mean() + (x == b).mean() / 2 for x in a]) if len(a) and len(b) else None


def test_feature_selection_equals_brute_force(matrix, values):
    found = {r.feature_name: r for r in separation.feature_selection(matrix).collect()}
    assert found.keys() == set(FEATURE_COLUMNS)
    default = values.TARGET == 1
    auc = {f: area(values.loc[default, f].dropna().to_numpy(), values.loc[~default, f].dropna().to_numpy()) for f in FEATURE_COLUMNS}
    kept = []
    for f in sorted(FEATURE_COLUMNS, key=lambda f: (-round(abs((0.5 if auc[f] is None else auc[f]) - 0.5), 9), f)):
        assert found[f].auc == (None if auc[f] is None else pytest.approx(auc[f], abs=1e-12))
        same = None
        for k in kept:
            both = values[[f, k]].dropna()
            if both[f].nunique() > 1 and both[k].nunique() > 1 and abs(np.corrcoef(both[f], both[k])[0, 1]) >= 0.95:
                same = k
                break
        assert (found[f].kept, found[f].redundant_with) == (same is None, same)
        kept += [f] if same is None else []


def test_ties_constants_and_missing_values(spark):
    rows = [(k, int(k < 4), float(k % 2), 7.0, None, float(k), 2.0 * k, float("nan")) for k in range(12)]
    small = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, a double, b double, c double, d double, e double, f double")
    found = {r.feature_name: r for r in separation.feature_selection(small, list("abcdef")).collect()}
    assert [found[x].auc for x in "abcdef"] == [0.5, 0.5, None, 0.0, 0.0, None]
    assert [x for x in "abcdef" if not found[x].kept] == ["e"] and found["e"].redundant_with == "d"
    assert separation.feature_selection(small.limit(0), ["a"]).collect() == [("a", None, True, None)]


def test_feature_drift(spark, matrix, values):
    same = separation.feature_drift(matrix, matrix).collect()
    assert all(r.distance in (0.0, None) and r.clients_then == r.clients_now for r in same)
    half = matrix.where("SK_ID_CURR % 3 = 0")
    found = {r.feature_name: r for r in separation.feature_drift(half, matrix).collect()}
    for f in FEATURE_COLUMNS:
        a, b = np.sort(values.loc[values.SK_ID_CURR % 3 == 0, f].dropna()), np.sort(values[f].dropna())
        at = np.concatenate([a, b])
        want = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max() if len(a) else None
        assert (found[f].clients_then, found[f].clients_now) == (len(a), len(b))
        assert found[f].distance == (None if want is None else pytest.approx(want, abs=1e-12))
    low, high = (spark.createDataFrame([(x,) for x in v], "x double") for v in ([1.0, 2.0], [3.0, 3.0, 9.0]))
    assert separation.feature_drift(low, high, ["x"]).first().distance == 1.0


def test_undersampling_is_balanced_and_repeatable(spark):
    rows = spark.range(1000).selectExpr("id AS SK_ID_CURR", "CAST(id % 10 = 0 AS int) AS TARGET")
    first, again = (sorted(imbalance.undersampled(x).collect()) for x in (rows, rows.repartition(7)))
    assert first == again
    assert [sum(r.TARGET == x for r in first) for x in (0, 1)] == [100, 100]


def test_imbalance_comparison(spark, data_root):
    matrix = build.written_feature_matrix(spark, os.path.join(data_root, "sf0.01"), "test-imbalance")
    first, again = (sorted(imbalance.imbalance_comparison(matrix).collect()) for _ in range(2))
    assert [r.approach for r in first] == sorted(imbalance.APPROACHES)
    for a, b in zip(first, again):
        assert a.roc_auc > 0.6 and a.defaults / a.clients < a.average_precision < 1
        assert (a.roc_auc, a.average_precision) == (pytest.approx(b.roc_auc), pytest.approx(b.average_precision))


def test_average_precision_with_ties(spark):
    rows = spark.createDataFrame([("x", 0.9, 1), ("x", 0.5, 1), ("x", 0.5, 0), ("x", 0.1, 0), ("y", 0.3, 0)], "g string, v double, TARGET int")
    found = {r.g: r for r in separation.class_separation(rows, "g", "v").collect()}
    assert found["x"].average_precision == pytest.approx((1 + 2 / 3) / 2) and found["x"].auc == 0.875
    assert found["y"].auc is None and found["y"].average_precision is None


def test_gap_intervals_are_close_to_normal_ones(matrix, values):
    found = {r.feature_name: r for r in imbalance.feature_gap_intervals(matrix).collect()}
    for f in FEATURE_COLUMNS:
        a, b = (values.loc[values.TARGET == t, f].dropna() for t in (1, 0))
        r = found[f]
        if len(a) and len(b):
            assert r.gap == pytest.approx(a.mean() - b.mean(), abs=1e-6, rel=1e-9) and r.ci_low <= r.ci_high
    rng = np.random.default_rng(1)
    large = pd.DataFrame({"SK_ID_CURR": range(6000), "TARGET": [k % 3 == 0 for k in range(6000)], "x": rng.normal(5, 2, 6000)}).astype({"TARGET": "int32"})
    r = imbalance.feature_gap_intervals(matrix.sparkSession.createDataFrame(large), ["x"]).first()
    error = np.sqrt(sum(g.x.var() / len(g) for _, g in large.groupby("TARGET")))
    assert (r.ci_low, r.ci_high) == (pytest.approx(r.gap - 1.96 * error, abs=error / 4), pytest.approx(r.gap + 1.96 * error, abs=error / 4))


def test_risk_bins_are_steady_and_whole(matrix, values):
    bins = calibration.feature_risk_bins(matrix).toPandas()
    for f, rows in bins.groupby("feature_name"):
        assert rows.clients.sum() == len(values) and rows.defaults.sum() == (values.TARGET == 1).sum()
        rates = rows[rows.bin > 0].sort_values("bin").default_rate.diff().dropna()
        assert (rates > 0).all() or (rates < 0).all()
        assert rows.loc[rows.bin == 0, "clients"].sum() == values[f].isna().sum()


def test_steady_rates_merge_what_is_out_of_order():
    groups, loss = calibration._steady([(10, 1), (10, 3), (10, 2), (10, 5)], 1)
    assert [len(g) for g in groups] == [1, 2, 1] and float(loss) == pytest.approx(2 * 10 * 0.05**2)
    assert [len(g) for g in calibration._steady([(10, 1), (10, 3)], -1)[0]] == [2]


def test_calibrated_scores(spark, data_root):
    found = build.calibrated_default_scores(spark, os.path.join(data_root, "sf0.01")).toPandas().sort_values("score")
    assert found.notna().all().all() and found.default_probability.between(0, 1).all()
    assert (found.default_probability.diff().dropna() >= -1e-12).all()


def test_arriving_applications_are_scored_once_across_a_restart(spark, source, scratch_dir):
    arriving, stored, out, checkpoint = (os.path.join(scratch_dir, x) for x in ("arriving", "stored", "scores", "checkpoint"))
    build.store_scoring_model(spark, source, stored)
    application = spark.read.parquet(f"{source}/application.parquet")
    for part in range(3):
        application.where(f"SK_ID_CURR % 3 = {part}").coalesce(1).write.mode("append").parquet(arriving)
        applications.score_arriving_applications(spark, arriving, stored, out, checkpoint, 1)
    found = applications.score_arriving_applications(spark, arriving, stored, out, checkpoint).toPandas()
    assert sorted(found.SK_ID_CURR) == sorted(r[0] for r in application.select("SK_ID_CURR").collect())
    batch = build.default_risk_scores(spark, source).toPandas().set_index("SK_ID_CURR").score
    assert np.allclose(found.set_index("SK_ID_CURR").score.sort_index(), batch.sort_index(), atol=1e-6)
