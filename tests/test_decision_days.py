"""Features at every decision's own day equal the features at that one cutoff."""

import os

import pytest
from riskfold.plans import analysis


def test_backtest_scores_loans_with_repayments(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    matrix = analysis.decision_day_matrix(spark, source)
    keys = ["SK_ID_PREV", "SK_ID_CURR", "DAYS_DECISION"]
    outcomes = analysis.contract_outcomes(spark, source).where("repayments > 0")
    want = {tuple(r[:3]): int(r[3] > 0) for r in matrix.select(*keys).join(outcomes, "SK_ID_PREV").select(*keys, "late_30_repayments").collect()}
    rows = analysis.earlier_loan_backtest(spark, source).collect()
    assert len(rows) == len(want) and {tuple(r[:3]): r.late_30 for r in rows} == want
    assert all(0 <= r.score <= 1 for r in rows)
    held = [(r.score, r.late_30) for r in rows if r.SK_ID_CURR is not None and r.SK_ID_CURR % 5 == 0]
    late, fine = [s for s, y in held if y], [s for s, y in held if not y]
    area = sum((a > b) + 0.5 * (a == b) for a in late for b in fine) / (len(late) * len(fine))
    assert area >= 0.6


def test_matrix_is_planned_in_steps(spark, data_root):
    matrix = analysis.decision_day_matrix(spark, os.path.join(data_root, "sf0.001"))
    plan = matrix._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and plan.count("Aggregate") <= 1
