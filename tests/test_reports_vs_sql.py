"""Reports, row signals, point-in-time features and portfolio views agree
with their reference SQL run in DuckDB on the sample tables."""

import os

import pytest

from riskfold.plans import analysis, reports
from riskfold.plans.reference_sql import (
    as_of_sql,
    at_cutoff_sql,
    bureau_client_features_sql,
    bureau_loan_frame_sql,
    contract_outcomes_sql,
    sql_text,
)
from tests.helpers import assert_rows_close, duckdb_rows, spark_rows

CASES = {
    "class_balance": (reports.class_balance, lambda: sql_text("class_balance"), ["TARGET"]),
    "contract_share_by_class": (
        reports.contract_share_by_class,
        lambda: sql_text("contract_share_by_class"),
        ["TARGET", "NAME_CONTRACT_TYPE"],
    ),
    "gender_share_by_class": (
        reports.gender_share_by_class,
        lambda: sql_text("gender_share_by_class"),
        ["TARGET", "CODE_GENDER"],
    ),
    "income_by_gender": (reports.income_by_gender, lambda: sql_text("income_by_gender"), ["CODE_GENDER"]),
    "default_rate_by_category": (
        reports.default_rate_by_category,
        lambda: sql_text("default_rate_by_category"),
        ["column_name", "value"],
    ),
    "describe_column": (reports.describe_column, lambda: sql_text("describe_column"), ["Table", "Row"]),
    "table_shape": (reports.table_shape, lambda: sql_text("table_shape"), ["table_name"]),
    "status_code_profile": (reports.status_code_profile, lambda: sql_text("status_code_profile"), ["STATUS"]),
    "orphan_balance_loans": (reports.orphan_balance_loans, lambda: sql_text("orphan_balance_loans"), ["SK_ID_BUREAU"]),
    "history_coverage": (reports.history_coverage, lambda: sql_text("history_coverage"), ["source"]),
    "bureau_delinquency_by_month": (
        analysis.bureau_delinquency_by_month,
        lambda: sql_text("bureau_delinquency_by_month"),
        ["MONTHS_BALANCE"],
    ),
    "pos_delinquency_by_month": (
        analysis.pos_delinquency_by_month,
        lambda: sql_text("pos_delinquency_by_month"),
        ["MONTHS_BALANCE"],
    ),
    "installments_row_signals": (
        analysis.installments_row_signals_job,
        lambda: sql_text("installments_row_signals"),
        ["SK_ID_PREV", "SK_ID_CURR", "DAYS_INSTALMENT", "dpd", "pay_ratio", "is_underpaid"],
    ),
    "previous_application_row_signals": (
        analysis.previous_application_row_signals_job,
        lambda: sql_text("previous_application_row_signals"),
        ["SK_ID_PREV", "SK_ID_CURR", "is_approved", "is_refused", "is_last_1y", "credit_to_application", "credit_minus_application"],
    ),
    "pos_cash_row_progress": (
        analysis.pos_cash_row_progress_job,
        lambda: sql_text("pos_cash_row_progress"),
        ["SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE", "progress", "is_late", "is_late_def"],
    ),
    "installments_features_as_of": (
        analysis.installments_features_as_of,
        lambda: as_of_sql("installments_features", "installments_payments"),
        ["SK_ID_CURR"],
    ),
    "pos_cash_features_as_of": (
        analysis.pos_cash_features_as_of,
        lambda: as_of_sql("pos_cash_features", "pos_cash_balance"),
        ["SK_ID_CURR"],
    ),
    "previous_application_features_as_of": (
        analysis.previous_application_features_as_of,
        lambda: as_of_sql("previous_application_features", "previous_application"),
        ["SK_ID_CURR"],
    ),
    "bureau_balance_features_as_of": (
        analysis.bureau_balance_features_as_of,
        lambda: as_of_sql("bureau_balance_features", "bureau_balance"),
        ["SK_ID_BUREAU"],
    ),
    "bureau_features_as_of": (
        analysis.bureau_features_as_of,
        lambda: at_cutoff_sql(sql_text("bureau_features")),
        ["SK_ID_CURR"],
    ),
    "bureau_loan_frame_as_of": (
        analysis.bureau_loan_frame_as_of,
        lambda: at_cutoff_sql(bureau_loan_frame_sql()),
        ["SK_ID_CURR", "SK_ID_BUREAU"],
    ),
    "bureau_client_features_as_of": (
        analysis.bureau_client_features_as_of,
        lambda: at_cutoff_sql(bureau_client_features_sql()),
        ["SK_ID_CURR"],
    ),
    "arrears_transitions": (
        analysis.arrears_transitions,
        lambda: sql_text("arrears_transitions"),
        ["from_status", "to_status"],
    ),
    "arrears_spells": (analysis.arrears_spells, lambda: sql_text("arrears_spells"), ["SK_ID_BUREAU", "start_month"]),
    "time_to_first_arrears": (
        analysis.time_to_first_arrears,
        lambda: sql_text("time_to_first_arrears"),
        ["age_months"],
    ),
    "contract_outcomes": (analysis.contract_outcomes, contract_outcomes_sql, ["SK_ID_PREV"]),
    "installment_settlement": (
        analysis.installment_settlement_job,
        lambda: sql_text("installment_settlement"),
        ["SK_ID_PREV", "NUM_INSTALMENT_NUMBER"],
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "odd")
    job, sql, key = CASES[name]
    cols_s, got = spark_rows(job(spark, data_dir), key)
    cols_d, want = duckdb_rows(sql(), data_dir, key)
    assert cols_s == cols_d
    assert_rows_close(got, want)
