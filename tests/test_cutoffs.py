"""Point-in-time rows, settled repayments and roll rates on small rows worked out by hand."""

from riskfold.operators.as_of import bureau_as_of
from riskfold.operators.installments import installment_settlement
from riskfold.operators.portfolio import arrears_transitions
from tests.helpers import frame, rows_of

BUREAU = "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, DAYS_CREDIT bigint, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_MAX_OVERDUE double"
SNAPSHOTS = "SNAPSHOT_ID bigint, SK_ID_BUREAU bigint, DAYS_SNAPSHOT bigint, CREDIT_ACTIVE string, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_MAX_OVERDUE double"


def test_credits_have_the_values_last_reported_before_the_cutoff(spark):
    bureau = frame(spark, BUREAU, """
        1, 10, Closed, -400, 100.0, 0.0, 0.0
        1, 11, Active, -365, 200.0, 50.0, 0.0
        1, 12, Active, -364, 300.0, 50.0, 0.0
        NULL, 13, Active, -500, 400.0, 50.0, 0.0
        2, 14, Active, NULL, 500.0, 50.0, 0.0
    """)
    snapshots = frame(spark, SNAPSHOTS, """
        1, 10, -390, Active, 90.0, 0.0
        3, 10, -370, Active, NULL, 7.0
        2, 10, -370, Active, 70.0, 0.0
        4, 10, -300, Closed, 0.0, 0.0
        5, 13, -365, Sold, 1.0, 2.0
        6, 11, -364, Active, 60.0, 0.0
    """)
    columns = ("SK_ID_BUREAU", "DAYS_CREDIT", "AMT_CREDIT_SUM", "CREDIT_ACTIVE", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_MAX_OVERDUE")
    want = [(10, -35, 100.0, "Active", None, 7.0), (11, 0, 200.0, None, None, None), (13, -135, 400.0, "Sold", 1.0, 2.0)]
    assert rows_of(bureau_as_of(bureau, snapshots, -365).select(*columns), "SK_ID_BUREAU") == want
    # A later report and a later credit change nothing.
    earlier = bureau_as_of(bureau.where("DAYS_CREDIT <= -365"), snapshots.where("DAYS_SNAPSHOT <= -365"), -365)
    assert rows_of(earlier.select(*columns), "SK_ID_BUREAU") == want


def test_part_payments_settle_a_repayment(spark):
    ddl = "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER bigint, DAYS_INSTALMENT bigint, DAYS_ENTRY_PAYMENT bigint, AMT_INSTALMENT double, AMT_PAYMENT double"
    rows = frame(spark, ddl, """
        1, 5, 1.0, 1, -100, -101, 10.0, 4.0
        1, 5, 1.0, 1, -100, -101, 10.0, 4.0
        1, 5, 1.0, 1, -100, -95, 10.0, 6.0
        1, 5, 2.0, 1, -100, -90, 10.0, 1.0
        1, 5, 1.0, 2, -70, -71, 10.0, 9.5
        1, 5, 1.0, 2, -70, NULL, 10.0, 0.25
        1, 5, NaN, 3, -40, NULL, NaN, NaN
        1, 5, 1.0, NULL, -10, -20, 3.0, 3.0
    """)
    assert rows_of(installment_settlement(rows), "NUM_INSTALMENT_NUMBER") == [
        (1, None, -10, 3.0, 1, 3.0, 0.0, -20, 0),
        (1, 1, -100, 10.0, 3, 11.0, 0.0, -95, 5),
        (1, 2, -70, 10.0, 2, 9.75, 0.25, None, None),
        (1, 3, -40, None, 0, 0.0, None, None, None),
    ]


def test_moves_join_neighbouring_months_only(spark):
    rows = frame(spark, "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string", """
        1, -3, 0
        1, -2, 1
        1, -2, 1
        1, -2, C
        1, 0, C
        2, -3, 0
        2, -2, 0
        2, -1, NULL
        3, NULL, 0
    """)
    third = round(1 / 3, 6)
    assert rows_of(arrears_transitions(rows), ["from_status", "to_status"]) == [("0", "0", 1, third), ("0", "1", 1, third), ("0", "C", 1, third)]
