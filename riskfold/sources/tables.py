"""Declared contracts of the source tables and name-based reading.

Every table is bound by column *name*, never by position, and cast to one
fixed Spark type per column so that feature types never depend on what a
file happened to contain.  Extra columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Column name -> Spark SQL type, in the source files' order.
SCHEMAS: dict[str, dict[str, str]] = {
    "application": {
        "SK_ID_CURR": "bigint",
        "TARGET": "int",
        "NAME_CONTRACT_TYPE": "string",
        "CODE_GENDER": "string",
        "FLAG_OWN_CAR": "string",
        "CNT_CHILDREN": "bigint",
        "AMT_INCOME_TOTAL": "double",
        "AMT_CREDIT": "double",
        "AMT_ANNUITY": "double",
        "NAME_INCOME_TYPE": "string",
        "DAYS_BIRTH": "bigint",
        "DAYS_EMPLOYED": "bigint",
        "ORGANIZATION_TYPE": "string",
    },
    "bureau": {
        "SK_ID_CURR": "bigint",
        "SK_ID_BUREAU": "bigint",
        "CREDIT_ACTIVE": "string",
        "CREDIT_CURRENCY": "string",
        "DAYS_CREDIT": "bigint",
        "DAYS_CREDIT_ENDDATE": "bigint",
        "AMT_CREDIT_MAX_OVERDUE": "double",
        "AMT_CREDIT_SUM": "double",
        "AMT_CREDIT_SUM_DEBT": "double",
        "CREDIT_TYPE": "string",
    },
    "bureau_balance": {
        "SK_ID_BUREAU": "bigint",
        "MONTHS_BALANCE": "bigint",
        "STATUS": "string",
    },
    "bureau_snapshots": {
        "SNAPSHOT_ID": "bigint",
        "SK_ID_BUREAU": "bigint",
        "DAYS_SNAPSHOT": "bigint",
        "CREDIT_ACTIVE": "string",
        "AMT_CREDIT_SUM_DEBT": "double",
        "AMT_CREDIT_MAX_OVERDUE": "double",
    },
    "previous_application": {
        "SK_ID_PREV": "bigint",
        "SK_ID_CURR": "bigint",
        "NAME_CONTRACT_TYPE": "string",
        "AMT_ANNUITY": "double",
        "AMT_APPLICATION": "double",
        "AMT_CREDIT": "double",
        "AMT_DOWN_PAYMENT": "double",
        "NAME_CASH_LOAN_PURPOSE": "string",
        "NAME_CONTRACT_STATUS": "string",
        "DAYS_DECISION": "bigint",
        "CNT_PAYMENT": "double",
    },
    "pos_cash_balance": {
        "SK_ID_PREV": "bigint",
        "SK_ID_CURR": "bigint",
        "MONTHS_BALANCE": "bigint",
        "CNT_INSTALMENT": "double",
        "CNT_INSTALMENT_FUTURE": "double",
        "NAME_CONTRACT_STATUS": "string",
        "SK_DPD": "bigint",
        "SK_DPD_DEF": "bigint",
    },
    "installments_payments": {
        "SK_ID_PREV": "bigint",
        "SK_ID_CURR": "bigint",
        "NUM_INSTALMENT_VERSION": "double",
        "NUM_INSTALMENT_NUMBER": "bigint",
        "DAYS_INSTALMENT": "bigint",
        "DAYS_ENTRY_PAYMENT": "bigint",
        "AMT_INSTALMENT": "double",
        "AMT_PAYMENT": "double",
    },
    "column_dictionary": {
        "Table": "string",
        "Row": "string",
        "Description": "string",
        "Special": "string",
    },
}

# The six tables that grow with the portfolio (the dictionary is fixed).
GROWING_TABLES: tuple[str, ...] = (
    "application",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
)
SOURCE_TABLES: tuple[str, ...] = GROWING_TABLES + ("column_dictionary",)

# History tables carrying a client key.
CLIENT_HISTORY_TABLES: tuple[str, ...] = (
    "bureau",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
)

# Columns each feature builder needs, by builder name, with its input table.
REQUIRED_COLUMNS: dict[str, tuple[str, tuple[str, ...]]] = {
    "bureau_features": (
        "bureau",
        (
            "SK_ID_CURR",
            "SK_ID_BUREAU",
            "CREDIT_ACTIVE",
            "DAYS_CREDIT",
            "AMT_CREDIT_SUM",
            "AMT_CREDIT_SUM_DEBT",
            "AMT_CREDIT_MAX_OVERDUE",
        ),
    ),
    "bureau_balance_features": (
        "bureau_balance",
        ("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"),
    ),
    "previous_application_features": (
        "previous_application",
        (
            "SK_ID_CURR",
            "SK_ID_PREV",
            "NAME_CONTRACT_STATUS",
            "DAYS_DECISION",
            "AMT_APPLICATION",
            "AMT_CREDIT",
            "AMT_ANNUITY",
            "CNT_PAYMENT",
        ),
    ),
    "pos_cash_features": (
        "pos_cash_balance",
        (
            "SK_ID_CURR",
            "MONTHS_BALANCE",
            "SK_DPD",
            "SK_DPD_DEF",
            "CNT_INSTALMENT",
            "CNT_INSTALMENT_FUTURE",
        ),
    ),
    "installments_features": (
        "installments_payments",
        (
            "SK_ID_CURR",
            "SK_ID_PREV",
            "DAYS_INSTALMENT",
            "DAYS_ENTRY_PAYMENT",
            "AMT_INSTALMENT",
            "AMT_PAYMENT",
        ),
    ),
}


class MissingColumnsError(ValueError):
    """Raised while planning when an input lacks columns a job needs."""


def missing_columns(df: DataFrame, needed: Iterable[str]) -> list[str]:
    have = set(df.columns)
    return sorted(c for c in needed if c not in have)


def require_columns(df: DataFrame, needed: Iterable[str], what: str) -> None:
    """Fail before any Spark job runs if ``df`` lacks a needed column."""
    missing = missing_columns(df, needed)
    if missing:
        raise MissingColumnsError(f"{what}: missing required columns: {missing}")


def require_builder_columns(df: DataFrame, builder: str) -> None:
    table, needed = REQUIRED_COLUMNS[builder]
    require_columns(df, needed, f"{builder} on {table}")


def _fitted(df: DataFrame, column: str, kind: str) -> Column:
    stored = df.schema[column].dataType.simpleString()
    if stored == kind or kind == "string":
        return F.col(column).cast(kind)
    if kind == "double":
        return F.col(column).try_cast(kind)
    # '-12.0' and -12.0 are whole numbers; NaN isn't one.
    number = F.col(column).try_cast("double")
    return F.coalesce(F.col(column).try_cast(kind), F.when(~F.isnan(number), number).try_cast(kind))


def typed(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Select ``columns`` (default: every declared column present) by name and
    cast each to its declared type.  In whole-number columns NaN, and in any
    column text that doesn't fit the type, become null."""
    schema = SCHEMAS[table]
    if columns is None:
        columns = [c for c in schema if c in df.columns]
    require_columns(df, columns, table)
    return df.select(*[_fitted(df, c, schema[c]).alias(c) for c in columns])


def table_path(base_dir: str, table: str) -> str:
    return os.path.join(base_dir, f"{table}.parquet")


def read_table(
    spark: SparkSession, base_dir: str, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one source table stored as ``<base_dir>/<table>.parquet``.

    Columns are bound by name; the projection reaches the Parquet scan, so
    only the named columns are read.
    """
    return typed(spark.read.parquet(table_path(base_dir, table)), table, columns)


def read_raw(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read a source table with every stored column, untyped."""
    return spark.read.parquet(table_path(base_dir, table))
