"""Tables of changes, streaming feature jobs (with a stop and restart) and
batch refreshes, checked against the batch builders on the same rows."""

import os

from pyspark.sql import functions as F

from riskfold.operators.bureau import bureau_client_features, bureau_loan_frame
from riskfold.operators.installments import installments_features
from riskfold.sources.tables import read_raw
from riskfold.streaming import alerts, changes, features, incremental
from tests.helpers import assert_rows_close, rows_of


def test_changes_replace_and_insert_rows(spark, scratch_dir):
    path, compacted = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "compacted")
    first = spark.createDataFrame([(1, 1.0, None), (2, 2.0, "a"), (3, 3.0, None)], "k bigint, v double, w string")
    update = spark.createDataFrame([(2, None, "b"), (4, 40.0, None)], "k bigint, v double, w string")
    changes.write_changes(first, path, 2)
    # A batch that stopped midway is written again, here with other rows at first.
    changes.write_changes(first, path, 10)
    changes.write_changes(update, path, 10)
    want = [(1, 1.0, None), (2, None, "b"), (3, 3.0, None), (4, 40.0, None)]
    assert sorted(map(tuple, changes.current_rows(spark, path, ["k"]).collect())) == want
    changes.compact(spark, path, ["k"], compacted)
    changes.write_changes(update.where("k = 4").withColumn("v", F.lit(5.0)), compacted, 11)
    assert sorted(map(tuple, changes.current_rows(spark, compacted, ["k"]).collect())) == [*want[:3], (4, 5.0, None)]


def _arrive(df, folder, parts):
    df = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        df.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(folder)


def test_installments_stream_survives_restart(spark, data_root, scratch_dir):
    rows = read_raw(spark, os.path.join(data_root, "sf0.001"), "installments_payments").persist()
    src = os.path.join(scratch_dir, "src")
    paths = features.StreamPaths(os.path.join(scratch_dir, "job"))
    first, second = rows.randomSplit([0.5, 0.5], seed=7)
    _arrive(first, src, 2)
    features.installments_features_stream(spark, src, paths)
    _arrive(second, src, 2)
    got = features.installments_features_stream(spark, src, paths)
    want = installments_features(spark.read.parquet(src))
    assert_rows_close(rows_of(got.select(*want.columns), "SK_ID_CURR"), rows_of(want, "SK_ID_CURR"))
    # A run with nothing new changes nothing.
    again = features.installments_features_stream(spark, src, paths)
    assert_rows_close(rows_of(again.select(*want.columns), "SK_ID_CURR"), rows_of(want, "SK_ID_CURR"))


def test_bureau_client_stream_months_before_loans(spark, scratch_dir):
    # Made-up rows: loan 11's months arrive before its bureau row; loan 12 has no months.
    bureau = spark.createDataFrame(
        [(1, 10, "Active", -2), (1, 11, "Closed", -400), (1, 11, "Closed", -400), (2, 12, "Active", -50), (None, 13, "Active", -1)],
        "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, DAYS_CREDIT bigint",
    ).select(
        "SK_ID_CURR", "SK_ID_BUREAU", "CREDIT_ACTIVE", F.lit(None).cast("string").alias("CREDIT_CURRENCY"),
        "DAYS_CREDIT", F.lit(None).cast("bigint").alias("DAYS_CREDIT_ENDDATE"),
        F.lit(None).cast("double").alias("AMT_CREDIT_MAX_OVERDUE"), F.lit(1.0).alias("AMT_CREDIT_SUM"),
        F.lit(None).cast("double").alias("AMT_CREDIT_SUM_DEBT"), F.lit(None).cast("string").alias("CREDIT_TYPE"),
    )
    months = spark.createDataFrame(
        [(10, 0, "1"), (10, -1, "C"), (11, -3, "2"), (11, -4, "X"), (13, 0, "5"), (99, 0, "1")],
        "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string",
    )
    b_src, m_src = os.path.join(scratch_dir, "b"), os.path.join(scratch_dir, "m")
    paths = features.StreamPaths(os.path.join(scratch_dir, "job"))
    bureau.where("SK_ID_BUREAU = 10").coalesce(1).write.parquet(b_src)
    months.coalesce(1).write.parquet(m_src)
    features.bureau_client_features_stream(spark, b_src, m_src, paths)
    bureau.where("SK_ID_BUREAU <> 10").coalesce(1).write.mode("append").parquet(b_src)
    got = features.bureau_client_features_stream(spark, b_src, m_src, paths)
    want = bureau_client_features(bureau_loan_frame(bureau, bureau_balance=months))
    assert_rows_close(rows_of(got.select(*want.columns), "SK_ID_CURR"), rows_of(want, "SK_ID_CURR"))


def test_alerts_keep_repeats_and_skip_missing(spark, scratch_dir):
    # Made-up payment rows: a repeated late row, a row without a client, an unpaid row.
    rows = spark.createDataFrame(
        [(1, 5, 1.0, 1, -100, -60, 10.0, 10.0), (1, 5, 1.0, 1, -100, -60, 10.0, 10.0),
         (2, None, 1.0, 1, -100, -10, 10.0, 10.0), (3, 6, 1.0, 2, -50, None, 10.0, None), (4, 7, 1.0, 3, -50, -20, 5.0, 5.0)],
        features.source_schema("installments_payments"),
    )
    src = os.path.join(scratch_dir, "src")
    rows.coalesce(1).write.parquet(src)
    out = alerts.late_payment_alert_stream(spark, src, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp"))
    assert sorted(r.SK_ID_PREV for r in out.collect()) == [1, 1]
    again = alerts.late_payment_alert_stream(spark, src, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp"))
    assert again.count() == 2


def test_installments_refresh_is_idempotent(spark, data_root, scratch_dir):
    rows = read_raw(spark, os.path.join(data_root, "sf0.001"), "installments_payments")
    base = rows.where("DAYS_INSTALMENT <= -180")
    batch = rows.where("NOT (DAYS_INSTALMENT <= -180) OR DAYS_INSTALMENT IS NULL")
    hist, feats = os.path.join(scratch_dir, "h"), os.path.join(scratch_dir, "f")
    incremental.append_history(base, hist, "SK_ID_CURR", 0)
    changes.write_changes(installments_features(base), feats, 0)
    incremental.refresh_installments_features(spark, batch, 1, hist, feats)
    got = incremental.refresh_installments_features(spark, batch, 1, hist, feats)
    want = installments_features(rows)
    assert_rows_close(rows_of(got.select(*want.columns), "SK_ID_CURR"), rows_of(want, "SK_ID_CURR"))
