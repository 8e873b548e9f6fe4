"""Failure paths and schema-only checks: missing descriptions, missing
required columns, and validation before the full build runs."""

import os

import pytest

from riskfold.operators.explore import MissingDescriptionError, describe_columns
from riskfold.operators.quality import required_columns_check
from riskfold.plans import build
from riskfold.sources.tables import MissingColumnsError


def test_describe_columns_names_the_missing_pair(spark):
    # Made-up dictionary rows; one description ends in a space on purpose.
    dictionary = spark.createDataFrame(
        [("application_{train|test}.csv", "CODE_GENDER", "Gender as written ", None)],
        "Table string, Row string, Description string, Special string",
    )
    got = describe_columns(dictionary, [("application_{train|test}.csv", "CODE_GENDER")]).collect()
    assert got[0].Description == "Gender as written "
    with pytest.raises(MissingDescriptionError, match="NAME_CONTRACT_TYPE"):
        describe_columns(dictionary, [("application_*.csv", "NAME_CONTRACT_TYPE")])


def test_required_columns_check_reports_absent_columns(spark):
    bureau = spark.createDataFrame([(1, 2)], "SK_ID_CURR bigint, SK_ID_BUREAU bigint")
    rows = required_columns_check(spark, {"bureau": bureau}).where("builder = 'bureau_features'").collect()
    present = {r.column_name: r.present for r in rows}
    assert present["SK_ID_CURR"] and present["SK_ID_BUREAU"]
    assert not present["CREDIT_ACTIVE"] and not present["AMT_CREDIT_MAX_OVERDUE"]
    assert {r.column_name for r in required_columns_check(spark, {}).collect()} >= {"STATUS", "AMT_PAYMENT"}


def test_build_validates_every_input_before_running(spark, data_root, scratch_dir):
    # A copy of the sample tables where the payment table lacks AMT_PAYMENT.
    src = os.path.join(scratch_dir, "src")
    sample = os.path.join(data_root, "sf0.001")
    for t in ("application", "bureau", "bureau_balance", "previous_application", "pos_cash_balance"):
        spark.read.parquet(os.path.join(sample, f"{t}.parquet")).write.parquet(os.path.join(src, f"{t}.parquet"))
    spark.read.parquet(os.path.join(sample, "installments_payments.parquet")).drop("AMT_PAYMENT").write.parquet(
        os.path.join(src, "installments_payments.parquet")
    )
    out = os.path.join(scratch_dir, "out")
    with pytest.raises(MissingColumnsError, match="AMT_PAYMENT"):
        build.credit_feature_build(spark, src, out)
    assert not os.path.exists(out)
