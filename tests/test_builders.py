"""Hand-derived expected outputs for every feature builder.

Inputs cover nulls, NaN, boundaries of the look-back windows, repeated
rows, zero denominators and keys without history.
"""

import pytest
from pyspark.sql import functions as F

from riskfold.operators.bureau import (
    BUREAU_BALANCE_FEATURE_COLUMNS,
    BUREAU_CLIENT_FEATURE_COLUMNS,
    BUREAU_FEATURE_COLUMNS,
    bureau_balance_features,
    bureau_client_features,
    bureau_features,
    bureau_loan_frame,
)
from riskfold.operators.installments import INSTALLMENTS_FEATURE_COLUMNS, installments_features
from riskfold.operators.pos_cash import POS_CASH_FEATURE_COLUMNS, pos_cash_features
from riskfold.operators.previous_application import (
    PREVIOUS_APPLICATION_FEATURE_COLUMNS,
    previous_application_features,
)
from riskfold.sources.tables import MissingColumnsError
from tests.helpers import assert_rows_close, expected, frame, rows_of

BUREAU_DDL = (
    "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, DAYS_CREDIT bigint, "
    "AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_MAX_OVERDUE double"
)
BUREAU_ROWS = """
1,    10, Active, -364, 1000, 250,  NULL
1,    10, Active, -364, 1000, 250,  40
1,    11, Closed, -365, 500,  0,    90
1,    12, Sold,   -900, 200,  NULL, 0
2,    20, Active, NULL, 0,    NULL, NULL
3,    30, Closed, -3,   100,  0,    0
NULL, 40, Active, -1,   1,    1,    1
"""
BALANCE_DDL = "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string"
BALANCE_ROWS = """
10, 0,    C
10, -1,   0
10, -2,   2
10, -3,   X
11, -5,   C
30, 0,    1
30, NULL, 5
"""


@pytest.fixture()
def bureau(spark):
    return frame(spark, BUREAU_DDL, BUREAU_ROWS)


@pytest.fixture()
def balance(spark):
    return frame(spark, BALANCE_DDL, BALANCE_ROWS)


def test_bureau_features_edges(bureau):
    out = bureau_features(bureau)
    assert out.columns == ["SK_ID_CURR"] + BUREAU_FEATURE_COLUMNS
    assert_rows_close(
        rows_of(out, "SK_ID_CURR"),
        expected(
            """
            1, 3, 2, 1, 0.666667, -364, -900, 536, 0.5, 500.0, 2000.0, 0.25, 40.0, 1
            2, 1, 1, 0, 1.0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0
            3, 1, 0, 1, 0.0, -3, -3, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 1
            """
        ),
    )
    types = dict(out.dtypes)
    assert types["BUREAU_TOTAL_LOAN_COUNT"] == "bigint"
    assert types["BUREAU_DAYS_CREDIT_SPAN"] == "bigint"
    assert types["BUREAU_ACTIVE_DEBT_RATIO"] == "double"


def test_bureau_features_case_and_nan(spark):
    # Status variants differ from 'Active'; NaN debt counts as missing.
    nan = float("nan")
    df = spark.createDataFrame(
        [
            (5, 50, "active", -10, 100.0, nan, nan),
            (5, 51, "Active", -10, 100.0, 50.0, nan),
            (5, 52, " Closed", -10, 100.0, 50.0, 5.0),
        ],
        BUREAU_DDL,
    )
    (r,) = bureau_features(df).collect()
    assert r.BUREAU_ACTIVE_LOAN_COUNT == 1
    assert r.BUREAU_CLOSED_LOAN_COUNT == 0
    assert r.BUREAU_ACTIVE_LOAN_RATIO == 1.0
    assert r.BUREAU_OVERDUE_LOAN_RATIO == pytest.approx(1 / 3)
    assert r.BUREAU_ACTIVE_AMT_CREDIT_SUM_DEBT_SUM == 50.0
    assert r.BUREAU_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MAX == 0.0


def test_bureau_balance_features_edges(balance):
    out = bureau_balance_features(balance)
    assert out.columns == ["SK_ID_BUREAU"] + BUREAU_BALANCE_FEATURE_COLUMNS
    assert_rows_close(
        rows_of(out, "SK_ID_BUREAU"),
        expected(
            """
            10, 4, -3, 0, 2.0, 3, 0.25, 1
            11, 1, -5, -5, 0.0, 0, 0.0, 0
            30, 1, 0, 0, 5.0, 0, 2.0, 1
            """
        ),
    )
    assert dict(out.dtypes)["BUREAU_BALANCE_HAS_POSITIVE_DPD"] == "int"


def test_status_with_spaces_and_text(spark):
    df = frame(spark, BALANCE_DDL, "1, 0,  3 \n1, -1, 1d\n1, -2, NULL")
    (r,) = bureau_balance_features(df).collect()
    assert r.BUREAU_BALANCE_DPD_MAX == 3.0
    assert r.BUREAU_BALANCE_RECORD_COUNT == 3


def test_loan_frame_keeps_every_bureau_row(bureau, balance):
    lf = bureau_loan_frame(bureau, bureau_balance=balance)
    assert lf.count() == 7
    null_client = lf.where(F.col("SK_ID_CURR").isNull()).collect()
    assert len(null_client) == 1 and null_client[0].BUREAU_TOTAL_LOAN_COUNT is None


def test_bureau_client_features_edges(bureau, balance):
    out = bureau_client_features(bureau_loan_frame(bureau, bureau_balance=balance))
    assert out.columns == ["SK_ID_CURR"] + BUREAU_CLIENT_FEATURE_COLUMNS
    assert_rows_close(
        rows_of(out, "SK_ID_CURR"),
        expected(
            """
            1, 4, 2.0, 1.333333, 0.166667, 0.25, 2, 0.666667, 2.0, 3, -364, -364, -3, -5, 0, -5, 0.25, 0
            2, 1, NULL, NULL, NULL, NULL, 0, NULL, NULL, NULL, 0, 0, NULL, NULL, NULL, NULL, NULL, 0
            3, 1, 5.0, 5.0, 2.0, 2.0, 1, 1.0, 0.0, 0, -3, -3, 0, 0, 0, 0, NULL, 1
            """
        ),
    )


def test_bureau_client_features_reference_sample(spark):
    ddl = (
        "SK_ID_CURR bigint, SK_ID_BUREAU bigint, BUREAU_BALANCE_DPD_MAX double, "
        "BUREAU_BALANCE_DPD_RATIO double, BUREAU_BALANCE_HAS_POSITIVE_DPD int, "
        "BUREAU_BALANCE_MONTH_SPAN bigint, BUREAU_DAYS_CREDIT_MOST_RECENT bigint, "
        "BUREAU_BALANCE_OLDEST_MONTH bigint, BUREAU_BALANCE_MOST_RECENT_MONTH bigint"
    )
    lf = frame(
        spark,
        ddl,
        """
        100001, 1, 0, 0.00, 0, 12,   0,   0,   0
        100001, 2, 1, 0.02, 1, 52,  -2,  -2,  -2
        100001, 3, 0, 0.00, 0, 24, -10, -10, -10
        100002, 4, 2, 0.10, 1, 36,  -1,  -1,  -1
        100002, 5, 0, 0.00, 0, 18,  -5,  -5,  -5
        100003, 6, 0, 0.00, 0, 60, -40, -40, -40
        """,
    )
    assert_rows_close(
        rows_of(bureau_client_features(lf), "SK_ID_CURR"),
        expected(
            """
            100001, 3, 1.0, 0.333333, 0.006667, 0.02, 1, 0.333333, 29.333333, 52, 0, -10, 0, -10, 0, -10, 0.011818, 1
            100002, 2, 2.0, 1.0, 0.05, 0.1, 1, 0.5, 27.0, 36, -1, -5, -1, -5, -1, -5, 0.066667, 1
            100003, 1, 0.0, 0.0, 0.0, 0.0, 0, 0.0, 60.0, 60, -40, -40, -40, -40, -40, -40, 0.0, 0
            """
        ),
    )


def test_previous_application_features_edges(spark):
    df = frame(
        spark,
        "SK_ID_CURR bigint, SK_ID_PREV bigint, NAME_CONTRACT_STATUS string, DAYS_DECISION bigint, "
        "AMT_APPLICATION double, AMT_CREDIT double, AMT_ANNUITY double, CNT_PAYMENT double",
        """
        1, 100, Approved, -364, 1000, 800,  100,  12
        1, 101, Refused,  -365, 0,    400,  NULL, NULL
        1, 102, Canceled, -700, 500,  NULL, 50,   6
        2, 200, Approved, NULL, NULL, NULL, NULL, NULL
        2, 200, Approved, NULL, NULL, NULL, NULL, NULL
        """,
    )
    out = previous_application_features(df)
    assert out.columns == ["SK_ID_CURR"] + PREVIOUS_APPLICATION_FEATURE_COLUMNS
    assert_rows_close(
        rows_of(out, "SK_ID_CURR"),
        expected(
            """
            1, 3, 1, 1, -364, -700, 1, 600.0, 800.0, 500.0, 75.0, 9.0, 12.0, 0.266667, 100.0, 0.333333, 0.333333, 1, 336
            2, 1, 2, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 2.0, 0.0, 0, 0
            """
        ),
    )


def test_pos_cash_features_edges(spark):
    df = frame(
        spark,
        "SK_ID_CURR bigint, MONTHS_BALANCE bigint, SK_DPD bigint, SK_DPD_DEF bigint, "
        "CNT_INSTALMENT double, CNT_INSTALMENT_FUTURE double",
        """
        1, -1,   0,    0,    10,   5
        1, -20,  8,    0,    10,   10
        1, -365, 4,    2,    0,    0
        1, -2,   NULL, NULL, NULL, 3
        2, NULL, 3,    0,    4,    1
        """,
    )
    out = pos_cash_features(df)
    assert out.columns == ["SK_ID_CURR"] + POS_CASH_FEATURE_COLUMNS
    assert_rows_close(
        rows_of(out, "SK_ID_CURR"),
        expected(
            """
            1, 4, -365, -1, 8, 4.0, 2, 0.125, 364, 0.5, 0.25, 0.25, 1
            2, 0, 0, 0, 3, 3.0, 0, 0.75, 0, 0.0, 0.0, 0.0, 1
            """
        ),
    )
    twelve = {r.SK_ID_CURR: r.POS_RECENT_1Y_DPD_RATIO for r in pos_cash_features(df, recent_months=-12).collect()}
    assert twelve[1] == 0.0


INSTALLMENTS_DDL = (
    "SK_ID_CURR bigint, SK_ID_PREV bigint, DAYS_INSTALMENT bigint, DAYS_ENTRY_PAYMENT bigint, "
    "AMT_INSTALMENT double, AMT_PAYMENT double"
)


def test_installments_features_edges(spark):
    df = frame(
        spark,
        INSTALLMENTS_DDL,
        """
        1, 100, -120, -125, 100, 100
        1, 100, -90,  -60,  100, 50
        1, 100, -60,  -29,  0,   20
        1, 100, -30,  NULL, 100, NULL
        2, 200, -91,  -81,  100, -10
        3, 300, -10,  NULL, 100, NULL
        4, 400, -50,  -48,  100, 60
        4, 400, -50,  -44,  100, 40
        4, 400, -20,  NULL, 100, NULL
        """,
    )
    out = installments_features(df)
    assert out.columns == ["SK_ID_CURR"] + INSTALLMENTS_FEATURE_COLUMNS
    assert_rows_close(
        rows_of(out, "SK_ID_CURR"),
        expected(
            """
            1, 20.333333, 31, 0.5, 0.25, 0.75, 0.5, 0.25, 30.5, 0.666667, 0.516667
            2, 10.0, 10, 1.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0
            3, 0.0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0
            4, 4.0, 6, 0.666667, 0.0, 0.5, 0.4, 0.666667, 4.0, 0.666667, 0.0
            """
        ),
    )
    assert dict(out.dtypes)["INST_DPD_MAX"] == "bigint"


def test_installments_missing_columns_fail_before_running(spark):
    df = spark.createDataFrame([(1, 2.0)], "SK_ID_CURR bigint, AMT_PAYMENT double")
    with pytest.raises(MissingColumnsError) as err:
        installments_features(df)
    assert "DAYS_INSTALMENT" in str(err.value) and "SK_ID_PREV" in str(err.value)


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], INSTALLMENTS_DDL)
    out = installments_features(df)
    assert out.count() == 0
    assert out.columns == ["SK_ID_CURR"] + INSTALLMENTS_FEATURE_COLUMNS


def test_same_result_after_repartition(spark):
    df = frame(
        spark,
        INSTALLMENTS_DDL,
        "\n".join(f"{i % 3}, {i}, {-i * 7}, {-i * 7 + (i % 11)}, 100, {50 + i}" for i in range(1, 60)),
    )
    a = rows_of(installments_features(df), "SK_ID_CURR")
    b = rows_of(installments_features(df.repartition(7)), "SK_ID_CURR")
    assert_rows_close(a, b)


@pytest.mark.parametrize(
    "recent_column", ["BUREAU_DAYS_CREDIT_MOST_RECENT", "BUREAU_BALANCE_MOST_RECENT_MONTH"]
)
def test_client_features_without_row_join_equal_loan_frame_path(spark, bureau, balance, data_root, recent_column):
    import os

    from riskfold.operators.bureau import bureau_client_features_from_parts
    from riskfold.sources.tables import read_table

    odd = os.path.join(data_root, "odd")
    for b, bb in ((bureau, balance), (read_table(spark, odd, "bureau"), read_table(spark, odd, "bureau_balance"))):
        reference = bureau_client_features(bureau_loan_frame(b, bureau_balance=bb), recent_column, -3)
        planned = bureau_client_features_from_parts(b, bureau_balance_features(bb), recent_column, -3)
        assert planned.columns == reference.columns
        assert dict(planned.dtypes) == dict(reference.dtypes)
        assert_rows_close(rows_of(planned, "SK_ID_CURR"), rows_of(reference, "SK_ID_CURR"))
