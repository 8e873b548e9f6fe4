"""Profiles and quality reports checked against brute-force pandas
computations on the sample tables with nulls, NaN and repeated rows."""

import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskfold.operators import quality
from riskfold.plans import analysis, features, reports
from riskfold.sources.sinks import write_table
from riskfold.sources.tables import GROWING_TABLES, SOURCE_TABLES
from tests.helpers import spark_rows


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def _pandas(odd_dir, t):
    return pq.read_table(os.path.join(odd_dir, f"{t}.parquet")).to_pandas()


def test_numeric_profile(spark, odd_dir):
    got = {(r.table_name, r.column_name): r for r in reports.numeric_profile(spark, odd_dir).collect()}
    for t in GROWING_TABLES:
        tbl = pq.read_table(os.path.join(odd_dir, f"{t}.parquet"))
        for f in tbl.schema:
            kind = str(f.type)
            if kind not in ("int64", "int32", "double"):
                assert (t, f.name) not in got
                continue
            r = got[(t, f.name)]
            vals = [v for v in tbl.column(f.name).to_pylist() if v is not None and not (isinstance(v, float) and math.isnan(v))]
            assert r.min_value == pytest.approx(float(min(vals)))
            assert r.max_value == pytest.approx(float(max(vals)))
            if kind.startswith("int"):
                lo, hi = min(vals), max(vals)
                want = (
                    "tinyint" if lo > -128 and hi < 127
                    else "smallint" if lo > -32768 and hi < 32767
                    else "int" if lo > -2147483648 and hi < 2147483647
                    else "bigint"
                )
                assert r.narrow_type == want, (t, f.name)
            else:
                assert r.narrow_type == "float", (t, f.name)


def test_narrow_types_keeps_values(spark, odd_dir):
    out = reports.narrow_types(spark, odd_dir)
    assert dict(out.dtypes) == {"SK_ID_BUREAU": "int", "MONTHS_BALANCE": "tinyint", "STATUS": "string"}
    assert out.count() == _pandas(odd_dir, "bureau_balance").shape[0]


def test_column_null_profile(spark, odd_dir):
    got = {(r.table_name, r.column_name): r for r in reports.column_null_profile(spark, odd_dir).collect()}
    for t in SOURCE_TABLES:
        pdf = pq.read_table(os.path.join(odd_dir, f"{t}.parquet")).to_pandas(types_mapper=None)
        tbl = pq.read_table(os.path.join(odd_dir, f"{t}.parquet"))
        for c in pdf.columns:
            col = tbl.column(c)
            nulls = col.null_count
            nans = 0
            if pd.api.types.is_float_dtype(pdf[c]):
                nans = int(sum(1 for v in col.to_pylist() if v is not None and math.isnan(v)))
            r = got[(t, c)]
            assert (r.rows, r.nulls, r.nans) == (len(pdf), nulls, nans), (t, c)
            assert r.missing_share == pytest.approx((nulls + nans) / len(pdf))


def test_category_value_counts(spark, odd_dir):
    got = {(r.table_name, r.column_name, r.value): r.rows for r in reports.category_value_counts(spark, odd_dir).collect()}
    want = {}
    for t in GROWING_TABLES:
        tbl = pq.read_table(os.path.join(odd_dir, f"{t}.parquet"))
        for f in tbl.schema:
            if str(f.type) == "string":
                for v in tbl.column(f.name).to_pylist():
                    want[(t, f.name, v)] = want.get((t, f.name, v), 0) + 1
    assert got == want


def test_duplicate_row_report(spark, odd_dir):
    got = {r.table_name: r for r in reports.duplicate_row_report(spark, odd_dir).collect()}
    keys = {"application": "SK_ID_CURR", "bureau": "SK_ID_BUREAU", "previous_application": "SK_ID_PREV"}
    for t in SOURCE_TABLES:
        pdf = _pandas(odd_dir, t)
        distinct = pdf.drop_duplicates()
        r = got[t]
        assert (r.rows, r.distinct_rows, r.repeated_rows) == (len(pdf), len(distinct), len(pdf) - len(distinct)), t
        if t in keys:
            k = keys[t]
            per_key = distinct[distinct[k].notna()].groupby(k).size()
            assert r.conflicting_keys == int((per_key > 1).sum()), t
        else:
            assert r.conflicting_keys is None


def test_required_columns_check(spark, odd_dir):
    rows = reports.required_columns_check(spark, odd_dir).collect()
    assert len(rows) == 7 + 3 + 8 + 6 + 6
    assert all(r.present for r in rows)


def test_null_key_quarantine(spark, odd_dir, scratch_dir):
    got = {r.table_name: r for r in reports.null_key_quarantine(spark, odd_dir, out_dir=scratch_dir).collect()}
    for t in ("bureau", "previous_application", "pos_cash_balance", "installments_payments"):
        pdf = _pandas(odd_dir, t)
        q = int(pdf["SK_ID_CURR"].isna().sum())
        assert (got[t].kept_rows, got[t].quarantined_rows) == (len(pdf) - q, q)
        held = spark.read.parquet(f"{scratch_dir}/{t}/quarantined=true")
        assert held.count() == q and held.columns == list(pdf.columns)


def test_client_lookup_and_feature_card(spark, odd_dir):
    others = sorted(set(_pandas(odd_dir, "bureau")["SK_ID_CURR"].dropna().astype(int)) - {100042})[:2]
    clients = [100042, *others]
    frame = features.build_bureau_loan_frame(spark, odd_dir).where(F.col("SK_ID_CURR").isin(clients))
    keys = ["SK_ID_CURR", "SK_ID_BUREAU"]
    columns, want = spark_rows(frame, keys)
    assert want and spark_rows(reports.client_lookup(spark, odd_dir, clients), keys) == (columns, want)
    card = reports.feature_card(spark, odd_dir, clients)
    assert card.columns == ["SK_ID_CURR", "feature_table", "feature_name", "value"]
    per_table = {r.feature_table: r["count"] for r in card.where("SK_ID_CURR = 100042").groupBy("feature_table").count().collect()}
    assert per_table.get("installments_features") == 10
    assert per_table.get("previous_application_features") == 18
    keys = card.groupBy("SK_ID_CURR", "feature_table", "feature_name").count().where("count > 1").count()
    assert keys == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_approximations_within_bounds(spark, data_root, folder):
    odd_dir = os.path.join(data_root, folder)
    exact = {}
    for t in ("application", "bureau", "previous_application", "pos_cash_balance", "installments_payments"):
        exact[t] = _pandas(odd_dir, t)["SK_ID_CURR"].dropna().nunique()
    for r in analysis.approx_distinct_clients(spark, odd_dir).collect():
        assert abs(r.approx_clients - exact[r.table_name]) <= 0.05 * exact[r.table_name]

    bureau = _pandas(odd_dir, "bureau")
    b = bureau[bureau["SK_ID_CURR"].notna()]
    total = b.groupby("SK_ID_CURR")["SK_ID_BUREAU"].nunique()
    recent = b[b["DAYS_CREDIT"] > -365].groupby("SK_ID_CURR")["SK_ID_BUREAU"].nunique()
    got = analysis.approx_bureau_loan_count(spark, odd_dir).collect()
    assert len(got) == len(total)
    for r in got:
        assert abs(r.approx_loans - total[r.SK_ID_CURR]) <= 0.05 * total[r.SK_ID_CURR]
        want = recent.get(r.SK_ID_CURR, 0)
        assert abs(r.approx_recent_loans - want) <= 0.05 * want

    inst = _pandas(odd_dir, "installments_payments")
    for r in analysis.approx_amount_quantiles(spark, odd_dir).collect():
        src = {"installments_payments": inst, "previous_application": _pandas(odd_dir, "previous_application"), "bureau": bureau}[r.table_name]
        vals = src[r.column_name].dropna().sort_values().to_numpy()
        n = len(vals)
        lo = (vals < r.value).sum()
        hi = (vals <= r.value).sum()
        # some rank position of the returned value lies within 0.01 N of q N
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n, (r.table_name, r.column_name, r.q)


def test_quarantine_needs_no_sorted_write(spark, scratch_dir, monkeypatch):
    partitions = []

    def write(df, path, partition_by=None):
        partitions.append(partition_by)
        return write_table(df, path, partition_by)

    monkeypatch.setattr(quality, "write_table", write)
    rows = spark.createDataFrame([(1, 5), (None, 6), (1, 5)], "SK_ID_CURR bigint, v int")
    got = quality.quarantine_null_keys(rows, f"{scratch_dir}/split", "rows").collect()
    assert [tuple(r) for r in got] == [("rows", 2, 1)] and partitions == [None, None]
