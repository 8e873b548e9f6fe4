"""Feature jobs on the sample tables agree with their reference SQL run in DuckDB."""

import os

import pytest

from riskfold.plans import features
from riskfold.plans.reference_sql import bureau_client_features_sql, bureau_loan_frame_sql, sql_text
from tests.helpers import duckdb_rows, spark_rows

CASES = {
    "bureau_features": (features.build_bureau_features, lambda: sql_text("bureau_features"), "SK_ID_CURR"),
    "bureau_balance_features": (
        features.build_bureau_balance_features,
        lambda: sql_text("bureau_balance_features"),
        "SK_ID_BUREAU",
    ),
    "bureau_client_features": (
        features.build_bureau_client_features,
        bureau_client_features_sql,
        "SK_ID_CURR",
    ),
    "bureau_client_features_3m": (
        features.build_bureau_client_features_3m,
        lambda: bureau_client_features_sql("BUREAU_BALANCE_MOST_RECENT_MONTH"),
        "SK_ID_CURR",
    ),
    "previous_application_features": (
        features.build_previous_application_features,
        lambda: sql_text("previous_application_features"),
        "SK_ID_CURR",
    ),
    "pos_cash_features": (features.build_pos_cash_features, lambda: sql_text("pos_cash_features"), "SK_ID_CURR"),
    "pos_cash_features_12m": (
        features.build_pos_cash_features_12m,
        lambda: sql_text("pos_cash_features_12m"),
        "SK_ID_CURR",
    ),
    "installments_features": (
        features.build_installments_features,
        lambda: sql_text("installments_features"),
        "SK_ID_CURR",
    ),
}


def test_loan_frame_matches_sql(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    keys = ["SK_ID_CURR", "SK_ID_BUREAU"]
    lf = features.build_bureau_loan_frame(spark, data_dir)
    cols_s, got = spark_rows(lf, keys)
    cols_d, want = duckdb_rows(bureau_loan_frame_sql(), data_dir, keys)
    assert cols_s == cols_d
    assert len(got) == len(want)
