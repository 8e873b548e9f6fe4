"""Row-level signals, point-in-time features, portfolio views and
approximate statistics over a folder of source tables."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import approx, as_of, decision_days, matrix, outcomes, portfolio, scoring, separation, survival
from riskfold.operators.bureau import (
    bureau_balance_features,
    bureau_client_features_from_parts,
    bureau_features,
    bureau_loan_frame,
)
from riskfold.operators.installments import (
    installment_settlement,
    installments_features,
    installments_row_signals,
)
from riskfold.operators.pos_cash import PROGRESS_COLUMNS, pos_cash_features, pos_cash_row_progress
from riskfold.operators.previous_application import (
    previous_application_features,
    previous_application_row_signals,
)
from riskfold.plans.build import written_feature_matrix
from riskfold.sources.sinks import output_dir, write_and_read, write_table
from riskfold.sources.tables import REQUIRED_COLUMNS, read_table

log = logging.getLogger(__name__)

# Default cutoffs of the point-in-time jobs: one year back.
CUTOFF_DAY = -365
CUTOFF_MONTH = -12


def _inputs(spark: SparkSession, source_dir: str, builder: str) -> DataFrame:
    table, cols = REQUIRED_COLUMNS[builder]
    return read_table(spark, source_dir, table, list(cols))


def installments_row_signals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delay, payment ratio and counted flags of every installment row."""
    return installments_row_signals(_inputs(spark, source_dir, "installments_features"))


def previous_application_row_signals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status flags and granted-versus-requested measures of every earlier application."""
    return previous_application_row_signals(_inputs(spark, source_dir, "previous_application_features"))


def pos_cash_row_progress_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repayment progress and lateness flags of every POS/cash month."""
    pos = read_table(spark, source_dir, "pos_cash_balance", PROGRESS_COLUMNS)
    return pos_cash_row_progress(pos)


def installments_features_as_of(spark: SparkSession, source_dir: str, cutoff_day: int = CUTOFF_DAY) -> DataFrame:
    """Installment features as known at ``cutoff_day``."""
    rows = as_of.installments_as_of(_inputs(spark, source_dir, "installments_features"), cutoff_day)
    return installments_features(rows)


def pos_cash_features_as_of(spark: SparkSession, source_dir: str, cutoff_month: int = CUTOFF_MONTH) -> DataFrame:
    """POS/cash features as known at ``cutoff_month``."""
    rows = as_of.pos_cash_as_of(_inputs(spark, source_dir, "pos_cash_features"), cutoff_month)
    return pos_cash_features(rows)


def previous_application_features_as_of(
    spark: SparkSession, source_dir: str, cutoff_day: int = CUTOFF_DAY
) -> DataFrame:
    """Earlier-application features as known at ``cutoff_day``."""
    rows = as_of.previous_application_as_of(_inputs(spark, source_dir, "previous_application_features"), cutoff_day)
    return previous_application_features(rows)


def bureau_balance_features_as_of(
    spark: SparkSession, source_dir: str, cutoff_month: int = CUTOFF_MONTH
) -> DataFrame:
    """Outside-loan status features as known at ``cutoff_month``."""
    rows = as_of.bureau_balance_as_of(_inputs(spark, source_dir, "bureau_balance_features"), cutoff_month)
    return bureau_balance_features(rows)


def bureau_features_as_of(spark: SparkSession, source_dir: str, cutoff_day: int = CUTOFF_DAY) -> DataFrame:
    """Outside-credit features as reported up to ``cutoff_day``."""
    snapshots = read_table(spark, source_dir, "bureau_snapshots")
    return bureau_features(as_of.bureau_as_of(_inputs(spark, source_dir, "bureau_features"), snapshots, cutoff_day))


def bureau_loan_frame_as_of(
    spark: SparkSession, source_dir: str, cutoff_month: int = CUTOFF_MONTH, cutoff_day: int = CUTOFF_DAY
) -> DataFrame:
    """Every outside credit opened up to the cutoff, with its loan and client features as known then."""
    bureau = as_of.bureau_opened_by(_inputs(spark, source_dir, "bureau_features"), cutoff_day)
    loans = bureau_balance_features_as_of(spark, source_dir, cutoff_month)
    # Written, so that adaptive execution can split a client with very many loans.
    path = output_dir(spark, source_dir, "bureau_loan_frame_as_of", f"client_features_{-cutoff_day}")
    return bureau_loan_frame(bureau, loans, write_and_read(bureau_features_as_of(spark, source_dir, cutoff_day), path))


def bureau_client_features_as_of(
    spark: SparkSession, source_dir: str, cutoff_month: int = CUTOFF_MONTH, cutoff_day: int = CUTOFF_DAY
) -> DataFrame:
    """Client-level bureau features over the loan frame as known at the cutoff."""
    bureau = read_table(spark, source_dir, "bureau", ["SK_ID_CURR", "SK_ID_BUREAU", "DAYS_CREDIT"])
    loans = bureau_balance_features_as_of(spark, source_dir, cutoff_month)
    return bureau_client_features_from_parts(as_of.bureau_opened_by(bureau, cutoff_day), loans)


def feature_matrix_as_of(
    spark: SparkSession, source_dir: str, cutoff_month: int = CUTOFF_MONTH, cutoff_day: int = CUTOFF_DAY
) -> DataFrame:
    """The feature matrix with every client feature as known at the cutoff."""
    tables = {
        "bureau_features": bureau_features_as_of(spark, source_dir, cutoff_day),
        "bureau_client_features": bureau_client_features_as_of(spark, source_dir, cutoff_month, cutoff_day),
        "previous_application_features": previous_application_features_as_of(spark, source_dir, cutoff_day),
        "pos_cash_features": pos_cash_features_as_of(spark, source_dir, cutoff_month),
        "installments_features": installments_features_as_of(spark, source_dir, cutoff_day),
    }
    return matrix.feature_matrix(read_table(spark, source_dir, "application", ["SK_ID_CURR", "TARGET"]), tables)


def histories(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The history tables behind the client features, by name, with the columns these need."""
    tables = {table: read_table(spark, source_dir, table, list(cols)) for table, cols in REQUIRED_COLUMNS.values()}
    return tables | {"bureau_snapshots": read_table(spark, source_dir, "bureau_snapshots")}


def decision_day_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client features of every earlier application as known the day before its decision."""
    return decision_days.decision_day_matrix(histories(spark, source_dir))


def earlier_loan_backtest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Risk of payments over 30 days late for every repaid earlier loan, from what was known before its decision.

    The classifier is fitted without the hold-out clients; the area under their ROC curve
    is logged and written to ``metrics``.
    """
    base = out_dir or output_dir(spark, source_dir, "earlier_loan_backtest")
    repaid = contract_outcomes(spark, source_dir).where("repayments > 0")
    labels = repaid.select("SK_ID_PREV", (F.col("late_30_repayments") > 0).cast("int").alias("TARGET"))
    loans = write_and_read(decision_day_matrix(spark, source_dir).join(labels, "SK_ID_PREV"), os.path.join(base, "loans"))
    keys = ["SK_ID_PREV", "SK_ID_CURR", "DAYS_DECISION", "late_30"]
    result = scoring.default_risk_scores(loans.withColumn("late_30", F.col("TARGET")), keys)
    log.info("hold-out ROC area of the earlier loans: %s", result.holdout_auc)
    metrics = (result.holdout_auc, result.holdout_positives, result.holdout_negatives)
    write_table(spark.createDataFrame([metrics], "holdout_auc double, late bigint, other bigint").coalesce(1), os.path.join(base, "metrics"))
    return write_and_read(result.scores, os.path.join(base, "scores"))


def feature_drift(
    spark: SparkSession, source_dir: str, cutoff_month: int = CUTOFF_MONTH, cutoff_day: int = CUTOFF_DAY
) -> DataFrame:
    """How far the distribution of every client feature has shifted since the cutoff."""
    then = feature_matrix_as_of(spark, source_dir, cutoff_month, cutoff_day)
    then = write_and_read(then, output_dir(spark, source_dir, "feature_drift", f"matrix_{-cutoff_day}"))
    return separation.feature_drift(then, written_feature_matrix(spark, source_dir, "feature_drift"))


def arrears_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every unbroken run of months that an outside loan spent in arrears."""
    return survival.arrears_spells(_inputs(spark, source_dir, "bureau_balance_features"))


def time_to_first_arrears(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of outside loans still without arrears, by age in months."""
    bureau = read_table(spark, source_dir, "bureau", ["SK_ID_BUREAU", "DAYS_CREDIT"])
    return survival.time_to_first_arrears(bureau, _inputs(spark, source_dir, "bureau_balance_features"))


def installment_settlement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was due, paid and is still owed for every scheduled repayment."""
    return installment_settlement(read_table(spark, source_dir, "installments_payments"))


def contract_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each approved earlier loan turned out."""
    previous = read_table(spark, source_dir, "previous_application", ["SK_ID_PREV", "NAME_CONTRACT_STATUS"])
    pos = read_table(spark, source_dir, "pos_cash_balance", ["SK_ID_PREV", "MONTHS_BALANCE", "NAME_CONTRACT_STATUS"])
    return outcomes.contract_outcomes(previous, read_table(spark, source_dir, "installments_payments"), pos)


def arrears_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves of outside loans between monthly status codes, with their shares."""
    return portfolio.arrears_transitions(_inputs(spark, source_dir, "bureau_balance_features"))


def bureau_delinquency_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of reporting outside loans in arrears, per month offset."""
    return portfolio.bureau_delinquency_by_month(_inputs(spark, source_dir, "bureau_balance_features"))


def pos_delinquency_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of POS/cash contracts past due, per month offset."""
    pos = read_table(spark, source_dir, "pos_cash_balance", ["SK_ID_PREV", "MONTHS_BALANCE", "SK_DPD"])
    return portfolio.pos_delinquency_by_month(pos)


def approx_distinct_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct clients of the application and history tables."""
    names = ["application", "bureau", "previous_application", "pos_cash_balance", "installments_payments"]
    return approx.approx_distinct_clients({n: read_table(spark, source_dir, n, ["SK_ID_CURR"]) for n in names})


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and tail quantiles of key money amounts."""
    inst = read_table(spark, source_dir, "installments_payments", ["AMT_INSTALMENT", "AMT_PAYMENT"])
    prev = read_table(spark, source_dir, "previous_application", ["AMT_CREDIT"])
    bureau = read_table(spark, source_dir, "bureau", ["AMT_CREDIT_SUM_DEBT"])
    return approx.approx_amount_quantiles(
        {
            ("installments_payments", "AMT_INSTALMENT"): inst,
            ("installments_payments", "AMT_PAYMENT"): inst,
            ("previous_application", "AMT_CREDIT"): prev,
            ("bureau", "AMT_CREDIT_SUM_DEBT"): bureau,
        }
    )


def approx_bureau_loan_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct outside loans per client, overall and in the last year."""
    bureau = read_table(spark, source_dir, "bureau", ["SK_ID_CURR", "SK_ID_BUREAU", "DAYS_CREDIT"])
    return approx.approx_bureau_loan_count(bureau)
