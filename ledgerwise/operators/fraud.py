"""Rule-based fraud screens over the ledger.

The per-account mean of ``txn_spike_flags`` covers an account's whole
history. It is built from per-(account, hour) partial sums and joined back
on (account, hour) (see ``functions.skew``), so the settlement account's
rows never meet in one task. Comparisons with a multiple of a mean stay in
exact decimals (``amount * count > factor * sum``); a mean is output as
``sum / count`` in double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema as S
from ..functions.codes import dec, money, ratio
from ..functions.skew import group_totals, previous_time, task_count
from ..functions.codes import ts_literal
from ..sources.bank import Bank, accounts, branches, fraud_reviews, ledger, staff


def high_frequency_accounts(bank: Bank, more_than: int = 2) -> DataFrame:
    """Accounts (known or not) with strictly more than ``more_than`` ledger rows."""
    return (
        ledger(bank)
        .groupBy("acid")
        .agg(F.count(F.lit(1)).alias("txn_count"))
        .where(F.col("txn_count") > more_than)
    )


def large_withdrawal_rows(bank: Bank, above=2000) -> DataFrame:
    """Ledger 'CW' rows strictly above ``above`` at a known branch."""
    cond = (F.upper(F.trim("txn_type")) == "CW") & (F.col("txn_amount") > money(above))
    b = branches(bank).select("brid", "branch_name")
    return ledger(bank, where=cond).join(b, "brid", "inner")


def large_withdrawals(bank: Bank, above=2000) -> DataFrame:
    """Cash withdrawals above a fixed amount, with holder name and branch."""
    rows = large_withdrawal_rows(bank, above).select(
        "tno", "acid", "txn_amount", "dot", "branch_name"
    )
    names = accounts(bank).select("acid", "name")
    return rows.join(names, "acid", "inner").select(
        "tno", "name", "txn_amount", "dot", "branch_name"
    )


def branch_daily_totals(bank: Bank) -> DataFrame:
    """Per known branch id and calendar date: total amount of its ledger rows."""
    b = branches(bank).select("brid")
    return (
        ledger(bank)
        .join(b, "brid", "left_semi")
        .groupBy("brid", F.to_date("dot").alias("txn_date"))
        .agg(F.sum("txn_amount").alias("daily_total"))
    )


def branch_daily_spikes(bank: Bank, factor=2) -> DataFrame:
    """Branch days whose total exceeds ``factor`` times the branch's mean day.

    The window runs over one row per branch day (already aggregated), so
    its partitions are bounded by the calendar, not by the ledger.
    """
    days = branch_daily_totals(bank)
    w = Window.partitionBy("brid")
    d = days.select(
        "*",
        F.sum("daily_total").over(w).alias("_s"),
        F.count("daily_total").over(w).alias("_n"),
    )
    b = branches(bank).select("brid", "branch_name")
    return (
        d.where(F.col("daily_total") * F.col("_n") > money(factor) * F.col("_s"))
        .join(b, "brid", "inner")
        .select(
            "brid",
            "branch_name",
            "txn_date",
            dec("daily_total", 22).alias("daily_total"),
            ratio("_s", "_n").alias("avg_daily_total"),
        )
    )


def txn_spike_flags(bank: Bank, factor=2) -> DataFrame:
    """Every ledger row, flagged when above ``factor`` times its account's mean."""
    t = ledger(bank).select("tno", "acid", "dot", "txn_amount")
    amt = F.col("txn_amount")
    t = group_totals(
        t,
        "acid",
        "dot",
        {
            "_s": amt,
            "_n": F.when(amt.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long"),
        },
    )
    flagged = amt * F.col("_n") > money(factor) * F.col("_s")
    return t.select(
        "tno",
        "acid",
        "dot",
        "txn_amount",
        ratio("_s", "_n").alias("avg_account_txn"),
        F.when(flagged, F.lit(S.SPIKE_FLAG)).otherwise(F.lit(S.SPIKE_NORMAL)).alias(
            "security_status"
        ),
    )


_ALERT_AMOUNT = T.DecimalType(22, 2)


def fraud_screen_alerts(bank: Bank) -> DataFrame:
    """One alert table from the four screens, each with its default parameters."""
    hf = high_frequency_accounts(bank).select(
        F.lit("high_frequency").alias("rule"),
        F.col("acid").cast("string").alias("entity_key"),
        F.lit(None).cast("date").alias("alert_date"),
        F.lit(None).cast(_ALERT_AMOUNT).alias("amount"),
    )
    lw = large_withdrawals(bank).select(
        F.lit("large_withdrawal").alias("rule"),
        F.col("tno").cast("string").alias("entity_key"),
        F.to_date("dot").alias("alert_date"),
        F.col("txn_amount").cast(_ALERT_AMOUNT).alias("amount"),
    )
    bs = branch_daily_spikes(bank).select(
        F.lit("branch_spike").alias("rule"),
        F.col("brid").alias("entity_key"),
        F.col("txn_date").alias("alert_date"),
        F.col("daily_total").cast(_ALERT_AMOUNT).alias("amount"),
    )
    ts = (
        txn_spike_flags(bank)
        .where(F.col("security_status") == S.SPIKE_FLAG)
        .select(
            F.lit("txn_spike").alias("rule"),
            F.col("tno").cast("string").alias("entity_key"),
            F.to_date("dot").alias("alert_date"),
            F.col("txn_amount").cast(_ALERT_AMOUNT).alias("amount"),
        )
    )
    return hf.unionByName(lw).unionByName(bs).unionByName(ts)


def account_risk_profile(bank: Bank) -> DataFrame:
    """Per account: activity and how often each screen fires on it."""
    act = ledger(bank).groupBy("acid").agg(
        F.count(F.lit(1)).alias("txn_count"),
        dec(F.sum("txn_amount"), 22).alias("total_volume"),
    )
    lw = (
        large_withdrawal_rows(bank)
        .groupBy("acid")
        .agg(F.count(F.lit(1)).alias("large_withdrawal_count"))
    )
    sp = (
        txn_spike_flags(bank)
        .where(F.col("security_status") == S.SPIKE_FLAG)
        .groupBy("acid")
        .agg(F.count(F.lit(1)).alias("spike_flag_count"))
    )
    n = F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint")
    return (
        accounts(bank)
        .select("acid")
        .join(act, "acid", "left")
        .join(lw, "acid", "left")
        .join(sp, "acid", "left")
        .select(
            "acid",
            n.alias("txn_count"),
            "total_volume",
            F.coalesce(F.col("large_withdrawal_count"), F.lit(0)).cast("bigint").alias(
                "large_withdrawal_count"
            ),
            F.coalesce(F.col("spike_flag_count"), F.lit(0)).cast("bigint").alias(
                "spike_flag_count"
            ),
            (n > 2).alias("high_frequency"),
        )
    )


def cheque_anomalies(bank: Bank) -> DataFrame:
    """Ledger rows whose cheque details disagree with their type, one row per anomaly.

    'missing_cheque': a cheque row without a cheque number or date;
    'unexpected_cheque': a cash row carrying cheque details;
    'post_dated_cheque': a cheque dated after the transaction.
    A row-level screen: no shuffle beyond the ledger's de-duplication.
    """
    t = ledger(bank)
    typ, no, when = F.col("txn_type"), F.col("chq_no"), F.col("chq_date")
    is_cheque = typ == "COD"
    found = F.filter(
        F.array(
            F.when(is_cheque & (no.isNull() | when.isNull()), F.lit("missing_cheque")),
            F.when(~is_cheque & (no.isNotNull() | when.isNotNull()), F.lit("unexpected_cheque")),
            F.when(is_cheque & (when > F.col("dot")), F.lit("post_dated_cheque")),
        ),
        lambda x: x.isNotNull(),
    )
    return t.select(
        "tno", "acid", "brid", "txn_type", "dot", "chq_no", "chq_date", "txn_amount",
        F.explode(found).alias("anomaly"),
    )


def txn_before_opening(bank: Bank) -> DataFrame:
    """Ledger rows dated before their account's opening, with the gap in days."""
    t = ledger(bank).select("tno", "acid", "brid", "dot", "txn_type", "txn_amount")
    opened = accounts(bank).select("acid", "doo")
    return (
        t.join(opened, "acid", "inner")
        .where(F.col("dot") < F.col("doo"))
        .select(
            "tno", "acid", "brid", "dot", "doo", "txn_type", "txn_amount",
            F.datediff(F.to_date("doo"), F.to_date("dot")).alias("days_before_opening"),
        )
    )


# Age bands of open reviews: (largest age in days, label), then the band past the last.
REVIEW_AGE_BANDS = ((7, "0-7"), (30, "8-30"), (90, "31-90"))
REVIEW_AGE_OLDEST = "91+"


def review_backlog(bank: Bank, as_of=None) -> DataFrame:
    """Fraud reviews still open (no verdict yet) per analyst and age band.

    A review's age is the number of calendar days from ``reviewed_at`` to
    ``as_of``, by default the newest ``reviewed_at`` in the review table.
    Open reviews pick up their transaction's amount with a join on ``tno``
    (unique on both sides, so no key is hot), are reduced per (analyst,
    band) with a partial aggregate, and only the reduced rows meet the staff
    table for the analyst's name. ``open_amount`` is NULL when no reviewed
    transaction is in the ledger.
    """
    reviews = fraud_reviews(bank)
    if as_of is None:
        # A scalar subquery: the planner computes it, nothing reaches the driver.
        as_of_col = reviews.agg(F.max("reviewed_at")).scalar()
    else:
        as_of_col = ts_literal(as_of)
    open_reviews = reviews.where(F.col("is_fraud").isNull()).select(
        "tno", "analyst_id", "reviewed_at"
    )
    amounts = ledger(bank).select("tno", "txn_amount")
    age = F.col("age_days")
    band = F.when(age.isNull(), F.lit(None).cast(T.StringType()))
    for upto, label in REVIEW_AGE_BANDS:
        band = band.when(age <= upto, F.lit(label))
    band = band.otherwise(F.lit(REVIEW_AGE_OLDEST))
    per = (
        open_reviews.withColumn(
            "age_days", F.datediff(F.to_date(as_of_col), F.to_date("reviewed_at"))
        )
        .join(amounts, "tno", "left")
        .groupBy("analyst_id", band.alias("age_band"))
        .agg(
            F.count(F.lit(1)).alias("open_reviews"),
            dec(F.sum("txn_amount"), 22).alias("open_amount"),
            F.min("reviewed_at").alias("oldest_reviewed_at"),
            F.max("age_days").alias("max_age_days"),
        )
    )
    names = staff(bank).select(
        F.col("user_id").alias("analyst_id"), F.col("user_name").alias("analyst_name")
    )
    return per.join(names, "analyst_id", "left").select(
        "analyst_id",
        "analyst_name",
        "age_band",
        "open_reviews",
        "open_amount",
        "oldest_reviewed_at",
        "max_age_days",
    )


def dormant_reactivations(bank: Bank, idle_days: int = 365) -> DataFrame:
    """Ledger rows that end a quiet spell of at least ``idle_days`` on their account.

    ``previous_dot`` is the account's latest transaction time strictly
    before the row's; ``idle_days`` counts calendar days between the two.
    A long-dormant account that suddenly moves money is a classic takeover
    signal. The previous time comes from the chunked lag of
    ``functions.skew``, so the settlement account is never gathered into one
    task. Rows without an account or a date are not screened.
    """
    t = ledger(bank, where=F.col("acid").isNotNull() & F.col("dot").isNotNull()).select(
        "tno", "acid", "brid", "dot", "txn_type", "txn_amount"
    )
    gap = F.datediff(F.to_date("dot"), F.to_date("previous_dot"))
    return (
        previous_time(t, "acid", "dot", "previous_dot", tasks=task_count(bank.txn))
        .where(gap >= idle_days)
        .select(
            "tno", "acid", "brid", "dot", "txn_type", "txn_amount", "previous_dot",
            gap.alias("idle_days"),
        )
    )
