"""Activity of accounts by the month they were opened in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import dec
from ..sources.bank import Bank, accounts, ledger
from .reports_sql import CLEAN_VIEWS

ACCOUNT_ACTIVITY_COHORTS_SQL = f"""
WITH {CLEAN_VIEWS},
opened AS (SELECT acid, doo, CAST(date_trunc('month', doo) AS DATE) AS cohort_month FROM account),
cohort AS (SELECT cohort_month, COUNT(*) AS n FROM opened GROUP BY cohort_month)
SELECT o.cohort_month, CAST(date_diff('month', o.doo, t.dot) AS INTEGER) AS months_since_opening,
       c.n AS cohort_accounts, COUNT(DISTINCT t.acid) AS active_accounts,
       COUNT(DISTINCT t.acid) / CAST(c.n AS DOUBLE) AS active_share, SUM(t.txn_amount) AS total_volume
FROM ledger t JOIN opened o ON o.acid = t.acid JOIN cohort c ON c.cohort_month IS NOT DISTINCT FROM o.cohort_month
GROUP BY 1, 2, 3
"""


def _month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def account_activity_cohorts(bank: Bank) -> DataFrame:
    """Per month of opening and account age in months: active accounts, their share and volume.

    The ledger is first reduced to one row per account and month, so the busiest account
    meets its opening date with a few rows, and distinct accounts are plain counts.
    """
    month = F.to_date(F.date_trunc("month", "dot"))
    monthly = ledger(bank).groupBy("acid", month.alias("month")).agg(F.sum("txn_amount").alias("volume"))
    opened = accounts(bank).select("acid", F.to_date(F.date_trunc("month", "doo")).alias("cohort_month"))
    sizes = opened.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_accounts"))
    age = (_month_number(F.col("month")) - _month_number(F.col("cohort_month"))).cast("int")
    active = monthly.join(opened, "acid").groupBy("cohort_month", age.alias("months_since_opening")).agg(
        F.count(F.lit(1)).alias("active_accounts"), dec(F.sum("volume"), 22).alias("total_volume")
    )
    return active.join(sizes, active["cohort_month"].eqNullSafe(sizes["cohort_month"])).select(
        active["cohort_month"],
        "months_since_opening",
        "cohort_accounts",
        "active_accounts",
        (F.col("active_accounts") / F.col("cohort_accounts")).alias("active_share"),
        "total_volume",
    )
