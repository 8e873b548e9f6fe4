"""Delimited-text loading: binding by header name, null spellings, quoting,
parse failures, missing columns and the Windows-1252 dictionary."""

import os

import pytest

from riskfold.plans.loads import load_column_dictionary, load_text_table
from riskfold.sources.tables import MissingColumnsError


def _write(path: str, text: str, encoding: str = "utf-8") -> str:
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))
    return path


def test_bureau_text_binds_by_name(spark, scratch_dir):
    # Made-up rows for the test: reordered columns, an extra column, null
    # spellings, a quoted comma and a leading space kept in the status.
    text = (
        "junk,AMT_CREDIT_MAX_OVERDUE,AMT_CREDIT_SUM_DEBT,AMT_CREDIT_SUM,DAYS_CREDIT,CREDIT_ACTIVE,SK_ID_BUREAU,SK_ID_CURR\n"
        '"a,b",NA,N/A,100.5,-12.0,Active,10,1\n'
        "x,NULL,NaN,,-3,\" Closed\",11,2\n"
        "y,,7,oops,1e1,XNA,12,NA\n"
    )
    path = _write(os.path.join(scratch_dir, "bureau.csv"), text)
    rows = load_text_table(spark, path, "bureau", os.path.join(scratch_dir, "out")).collect()
    assert [r.SK_ID_CURR for r in rows] == [1, 2, None]
    assert rows[0].DAYS_CREDIT == -12 and rows[2].DAYS_CREDIT == 10
    assert rows[0].AMT_CREDIT_SUM == 100.5 and rows[2].AMT_CREDIT_SUM is None
    assert rows[1].CREDIT_ACTIVE == " Closed" and rows[2].CREDIT_ACTIVE == "XNA"
    assert rows[0].AMT_CREDIT_MAX_OVERDUE is None and rows[1].AMT_CREDIT_SUM_DEBT is None
    assert rows[2].AMT_CREDIT_SUM_DEBT == 7.0


def test_missing_required_column_is_named(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "bb.csv"), "STATUS,SK_ID_BUREAU\nC,1\n")
    with pytest.raises(MissingColumnsError, match="MONTHS_BALANCE"):
        load_text_table(spark, path, "bureau_balance", os.path.join(scratch_dir, "out"))


def test_windows_1252_dictionary(spark, scratch_dir):
    # Made-up dictionary rows with a curly apostrophe, an ellipsis and a trailing space.
    text = 'Table,Row,Description,Special\r\nbureau.csv,SK_ID_CURR,"Client’s key, masked…",\r\nb.csv,X,ends with space ,s\r\n'
    path = _write(os.path.join(scratch_dir, "dict.csv"), text, "cp1252")
    rows = load_column_dictionary(spark, path, os.path.join(scratch_dir, "out")).collect()
    assert rows[0].Description == "Client’s key, masked…"
    assert rows[0].Special is None
    assert rows[1].Description == "ends with space "
    assert spark.conf.get("spark.sql.legacy.javaCharsets", None) in (None, "false")


def test_jobs_on_two_folders_keep_their_results_apart(spark):
    from riskfold.sources.sinks import output_dir

    assert output_dir(spark, "/data/a", "x") == output_dir(spark, "/data/a/", "x") != output_dir(spark, "/data/b", "x")


def test_numbers_as_real_files_hold_them(spark):
    from riskfold.sources.tables import typed

    rows = spark.createDataFrame([(1, float("nan"), "x", "-3.0"), (2, -5.0, "7.5", None)], "SK_ID_CURR long, DAYS_INSTALMENT double, AMT_PAYMENT string, DAYS_ENTRY_PAYMENT string")
    got = typed(rows, "installments_payments").orderBy("SK_ID_CURR").collect()
    assert [(r.DAYS_INSTALMENT, r.AMT_PAYMENT, r.DAYS_ENTRY_PAYMENT) for r in got] == [(None, None, -3), (-5, 7.5, None)]
