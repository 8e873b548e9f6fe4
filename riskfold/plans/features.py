"""Feature-table jobs over a folder of source tables.

Each job reads its sources by column name, builds one feature table and
writes it under the session's shared folder (or ``out_dir``), returning
the written table.  Writing also cuts the lineage, so callers that reuse
a table do not recompute it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.operators.bureau import (
    bureau_balance_features,
    bureau_client_features_from_parts,
    bureau_features,
    bureau_loan_frame,
)
from riskfold.operators.installments import installments_features
from riskfold.operators.pos_cash import pos_cash_features
from riskfold.operators.previous_application import previous_application_features
from riskfold.sources.sinks import output_dir, write_and_read
from riskfold.sources.tables import REQUIRED_COLUMNS, read_table


def _read_for(spark: SparkSession, source_dir: str, builder: str) -> DataFrame:
    table, columns = REQUIRED_COLUMNS[builder]
    return read_table(spark, source_dir, table, list(columns))


def _target(spark: SparkSession, source_dir: str, name: str, out_dir: str | None) -> str:
    return out_dir if out_dir else output_dir(spark, source_dir, name)


def build_bureau_features(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """13 outside-credit features per client, written as a table."""
    df = bureau_features(_read_for(spark, source_dir, "bureau_features"))
    return write_and_read(df, _target(spark, source_dir, "bureau_features", out_dir))


def build_bureau_balance_features(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """7 monthly-status features per outside loan, written as a table."""
    df = bureau_balance_features(_read_for(spark, source_dir, "bureau_balance_features"))
    return write_and_read(df, _target(spark, source_dir, "bureau_balance_features", out_dir))


def build_bureau_loan_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bureau row with its loan and client features attached.

    The client features are written first: adaptive execution can then split a
    client with very many loans, which it can't do right after an aggregate.
    """
    bureau = _read_for(spark, source_dir, "bureau_features")
    balance = _read_for(spark, source_dir, "bureau_balance_features")
    clients = write_and_read(bureau_features(bureau), output_dir(spark, source_dir, "bureau_loan_frame", "client_features"))
    return bureau_loan_frame(bureau, client_features=clients, bureau_balance=balance)


def client_bureau_features_from_sources(
    spark: SparkSession, source_dir: str, recent_column: str = "BUREAU_DAYS_CREDIT_MOST_RECENT", recent_bound: int = -3
) -> DataFrame:
    """17 client-level bureau features over the loan frame of the sources,
    planned without a join on the client key."""
    bureau = read_table(spark, source_dir, "bureau", ["SK_ID_CURR", "SK_ID_BUREAU", "DAYS_CREDIT"])
    loans = bureau_balance_features(_read_for(spark, source_dir, "bureau_balance_features"))
    return bureau_client_features_from_parts(bureau, loans, recent_column, recent_bound)


def build_bureau_client_features(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """17 client-level bureau features from the loan frame, written as a table."""
    df = client_bureau_features_from_sources(spark, source_dir)
    return write_and_read(df, _target(spark, source_dir, "bureau_client_features", out_dir))


def build_bureau_client_features_3m(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client-level bureau features whose recent-delinquency flag looks at
    loans reporting in the last three months of balance history."""
    return client_bureau_features_from_sources(spark, source_dir, "BUREAU_BALANCE_MOST_RECENT_MONTH", -3)


def build_previous_application_features(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """18 earlier-application features per client, written as a table."""
    df = previous_application_features(_read_for(spark, source_dir, "previous_application_features"))
    return write_and_read(df, _target(spark, source_dir, "previous_application_features", out_dir))


def build_pos_cash_features(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """12 POS/cash features per client, written as a table."""
    df = pos_cash_features(_read_for(spark, source_dir, "pos_cash_features"))
    return write_and_read(df, _target(spark, source_dir, "pos_cash_features", out_dir))


def build_pos_cash_features_12m(spark: SparkSession, source_dir: str) -> DataFrame:
    """POS/cash features whose recent late-month ratio uses the last twelve months."""
    return pos_cash_features(_read_for(spark, source_dir, "pos_cash_features"), recent_months=-12)


def build_installments_features(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """10 installment lateness features per client, written as a table."""
    df = installments_features(_read_for(spark, source_dir, "installments_features"))
    return write_and_read(df, _target(spark, source_dir, "installments_features", out_dir))
