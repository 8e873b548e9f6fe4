"""Exploration, profiling and quality reports over a folder of source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators import explore, profile, quality
from riskfold.operators.bureau import bureau_loan_frame
from riskfold.plans.build import bureau_rows, client_feature_plans
from riskfold.sources.sinks import output_dir, write_table
from riskfold.sources.tables import (
    CLIENT_HISTORY_TABLES,
    GROWING_TABLES,
    SOURCE_TABLES,
    read_raw,
    read_table,
)

# Columns looked up by default in the column dictionary.
DEFAULT_DESCRIBE = (
    ("application_{train|test}.csv", "NAME_CONTRACT_TYPE"),
    ("application_{train|test}.csv", "CODE_GENDER"),
)


def _sources(spark: SparkSession, source_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: read_raw(spark, source_dir, n) for n in names}


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of the seven source tables."""
    return profile.table_shape(_sources(spark, source_dir, SOURCE_TABLES))


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications per label value."""
    return explore.class_balance(read_table(spark, source_dir, "application", ["TARGET"]))


def contract_share_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each contract type within each label class."""
    app = read_table(spark, source_dir, "application", ["TARGET", "NAME_CONTRACT_TYPE"])
    return explore.category_share(app, "NAME_CONTRACT_TYPE")


def gender_share_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each declared gender within each label class."""
    app = read_table(spark, source_dir, "application", ["TARGET", "CODE_GENDER"])
    return explore.category_share(app, "CODE_GENDER")


def income_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean income per gender (without 'XNA') with a 95% normal interval."""
    app = read_table(spark, source_dir, "application", ["CODE_GENDER", "AMT_INCOME_TOTAL"])
    return explore.income_by_gender(app)


def default_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default rate per contract type and per gender value."""
    app = read_table(spark, source_dir, "application", ["TARGET", "NAME_CONTRACT_TYPE", "CODE_GENDER"])
    return explore.default_rate_by_category(app)


def describe_column(
    spark: SparkSession, source_dir: str, pairs: Sequence[tuple[str, str]] = DEFAULT_DESCRIBE
) -> DataFrame:
    """Stored descriptions of the requested (table, column) pairs."""
    dictionary = read_table(spark, source_dir, "column_dictionary", ["Table", "Row", "Description"])
    return explore.describe_columns(dictionary, pairs)


def client_lookup(spark: SparkSession, source_dir: str, clients: Sequence[int]) -> DataFrame:
    """Loan-frame rows of the listed clients, from these clients' credits and month rows only."""
    bureau, balance = bureau_rows(spark, source_dir, clients)
    return bureau_loan_frame(bureau, bureau_balance=balance)


def feature_card(spark: SparkSession, source_dir: str, clients: Sequence[int]) -> DataFrame:
    """All features of the listed clients as (table, feature, value) rows."""
    return explore.feature_card(spark, client_feature_plans(spark, source_dir, clients), clients)


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Range and narrowest type of every numeric column of the growing tables."""
    return profile.numeric_profile(_sources(spark, source_dir, GROWING_TABLES))


def narrow_types(
    spark: SparkSession, source_dir: str, table: str = "bureau_balance", out_dir: str | None = None
) -> DataFrame:
    """Rewrite a table with integer columns narrowed to their ranges."""
    narrowed = profile.narrow_types(read_raw(spark, source_dir, table))
    path = out_dir or output_dir(spark, source_dir, f"{table}_narrowed")
    write_table(narrowed, path)
    return spark.read.parquet(path)


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls and NaNs per column of the seven source tables."""
    return profile.null_profile(_sources(spark, source_dir, SOURCE_TABLES))


def category_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of every text value in the growing tables."""
    return profile.category_value_counts(_sources(spark, source_dir, GROWING_TABLES))


def status_code_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly status codes with counts and parsed arrears levels."""
    return profile.status_code_profile(read_table(spark, source_dir, "bureau_balance", ["STATUS"]))


# Key whose conflicting versions are counted, per table.
DUPLICATE_KEYS = {
    "application": "SK_ID_CURR",
    "bureau": "SK_ID_BUREAU",
    "previous_application": "SK_ID_PREV",
}


def duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows and conflicting keys per source table."""
    parts = [
        profile.duplicate_row_report(read_raw(spark, source_dir, t), t, DUPLICATE_KEYS.get(t))
        for t in SOURCE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def required_columns_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each builder's input has each column it needs."""
    tables = _sources(spark, source_dir, [t for t in GROWING_TABLES if t != "application"])
    return quality.required_columns_check(spark, tables)


def null_key_quarantine(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split history rows without a client key into a quarantine table.

    Each history table is written once under ``<out_dir>/<table>``, kept
    rows under ``quarantined=false`` and unchanged rows without a key under
    ``quarantined=true``, and the kept and quarantined counts are reported.
    """
    base = out_dir or output_dir(spark, source_dir, "null_key_quarantine")
    parts = [
        quality.quarantine_null_keys(read_raw(spark, source_dir, t), f"{base}/{t}", t) for t in CLIENT_HISTORY_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients with, without and unknown to each history source."""
    app = read_table(spark, source_dir, "application", ["SK_ID_CURR"])
    bureau = read_table(spark, source_dir, "bureau", ["SK_ID_CURR", "SK_ID_BUREAU"])
    balance = read_table(spark, source_dir, "bureau_balance", ["SK_ID_BUREAU"])
    histories = {
        "bureau": bureau.select("SK_ID_CURR"),
        "bureau_balance": quality.balance_clients(bureau, balance),
        "previous_application": read_table(spark, source_dir, "previous_application", ["SK_ID_CURR"]),
        "pos_cash_balance": read_table(spark, source_dir, "pos_cash_balance", ["SK_ID_CURR"]),
        "installments_payments": read_table(spark, source_dir, "installments_payments", ["SK_ID_CURR"]),
    }
    return quality.history_coverage(app, histories)


def orphan_balance_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans with monthly rows but no outside-credit row."""
    bureau = read_table(spark, source_dir, "bureau", ["SK_ID_BUREAU"])
    balance = read_table(spark, source_dir, "bureau_balance", ["SK_ID_BUREAU"])
    return quality.orphan_balance_loans(bureau, balance)
