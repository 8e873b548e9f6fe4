"""Physical plan properties of the feature builders: built-in expressions
only (no Python evaluation), no joins inside single-table builders, column
pruning and filter pushdown into the Parquet scans."""

import contextlib
import io
import os
import re

import pytest

from riskfold.operators.bureau import bureau_balance_features, bureau_client_features_from_parts, bureau_features
from riskfold.operators.installments import installments_features
from riskfold.operators.pos_cash import pos_cash_features
from riskfold.operators.previous_application import previous_application_features
from riskfold.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


BUILDERS = {
    "bureau": (bureau_features, "bureau", 7),
    "bureau_balance": (bureau_balance_features, "bureau_balance", 3),
    "previous_application": (previous_application_features, "previous_application", 8),
    "pos_cash_balance": (pos_cash_features, "pos_cash_balance", 6),
    # SK_ID_PREV is a required input column that no feature reads, so the scan prunes it.
    "installments_payments": (installments_features, "installments_payments", 5),
}


@pytest.mark.parametrize("table", sorted(BUILDERS))
def test_single_table_builders_plan(spark, sample, table):
    builder, source, width = BUILDERS[table]
    plan = _plan(builder(spark.read.parquet(os.path.join(sample, f"{source}.parquet"))))
    assert "Python" not in plan
    assert "Join" not in plan
    assert "Expand" not in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(len(s.split(",")) == width for s in schemas), schemas
    if table != "bureau_balance":
        assert "IsNotNull(SK_ID_CURR)" in plan


def test_client_bureau_features_join_only_on_loans(spark, sample):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bureau = read_table(spark, sample, "bureau")
        balance = read_table(spark, sample, "bureau_balance")
        df = bureau_client_features_from_parts(bureau, bureau_balance_features(balance))
        plan = _plan(df)
        assert "Python" not in plan
        # One join, on the loan key; nothing joins on the client key.
        assert len(re.findall(r"^\(\d+\) SortMergeJoin", plan, re.M)) == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
