"""Arrears of outside loans over time: unbroken spells, and the time until the first one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.operators.bureau import status_level

DAYS_PER_MONTH = 30


def arrears_spells(balance: DataFrame) -> DataFrame:
    """Every unbroken run of months that a loan spent in arrears.

    ``balance`` rows are first merged per loan and month, so repeated rows do not
    matter and a window never sees more than a loan's months.  A month without rows,
    or with none in arrears, ends a spell.  ``ongoing`` spells reach the last month
    that is known of the loan.
    """
    months = balance.where("MONTHS_BALANCE IS NOT NULL").groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(F.max(status_level()).alias("level"))
    loan = Window.partitionBy("SK_ID_BUREAU")
    late = months.withColumn("last_month", F.max("MONTHS_BALANCE").over(loan)).where("level > 0")
    # Within a run, month and row number rise together.
    run = F.col("MONTHS_BALANCE") - F.row_number().over(loan.orderBy("MONTHS_BALANCE"))
    spells = late.withColumn("run", run).groupBy("SK_ID_BUREAU", "run").agg(
        F.min("MONTHS_BALANCE").alias("start_month"),
        F.count("*").alias("months"),
        F.max("level").alias("worst_level"),
        (F.max("MONTHS_BALANCE") == F.max("last_month")).alias("ongoing"),
    )
    return spells.drop("run")


def time_to_first_arrears(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Share of outside loans without arrears by age, allowing for loans observed only in part.

    A loan counts at an age if it is reported then and was never in arrears before; the
    share is the product, over ages, of the part that stayed clean (the Kaplan-Meier
    estimate).
    """
    opened = bureau.where("DAYS_CREDIT IS NOT NULL").groupBy("SK_ID_BUREAU").agg(F.floor(F.min("DAYS_CREDIT") / DAYS_PER_MONTH).alias("opened"))
    late = F.max((status_level() > 0).cast("int"))
    known = balance.where(status_level().isNotNull() & F.col("MONTHS_BALANCE").isNotNull())
    months = known.groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(late.alias("late")).join(opened, "SK_ID_BUREAU")
    ages = months.withColumn("age_months", F.col("MONTHS_BALANCE") - F.col("opened")).where("age_months >= 0")
    first = F.min(F.when(F.col("late") == 1, F.col("age_months"))).over(Window.partitionBy("SK_ID_BUREAU"))
    at_risk = ages.withColumn("first", first).where("first IS NULL OR age_months <= first")
    table = at_risk.groupBy("age_months").agg(F.count("*").alias("loans_at_risk"), F.sum("late").alias("first_arrears"))
    # One row per month of age from here on.
    clean = 1 - F.col("first_arrears") / F.col("loans_at_risk")
    return table.withColumn("share_without_arrears", F.product(clean).over(Window.orderBy("age_months")))
