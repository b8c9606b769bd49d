"""Branch, product, region and account reports.

Every report aggregates the big tables (ledger, accounts) per key first and
joins the small branch, product and region tables last, so the large side
is reduced by a partial (map-side) aggregate before any shuffle, and no
report ever joins accounts with transactions row by row. The ``*_fanout``
variants reproduce the figures of the original branch views, whose two
independent left joins pair every account with every transaction of its
branch; they apply the resulting multipliers per branch instead of running
that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import dec, money, norm_code_value, signed_amount
from ..functions.skew import PIECE, frequent_keys, running_totals_over_ledger
from ..sources.bank import Bank, accounts, branches, ledger, ledger_by_account, products, regions


# --- per-branch building blocks -------------------------------------------


def ledger_by_branch(bank: Bank) -> DataFrame:
    """Per transaction branch id: row count, gross volume, deposits, withdrawals."""
    t = ledger(bank)
    return t.groupBy("brid").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("txn_amount").alias("volume"),
        F.sum(F.when(F.col("txn_type") == "CD", F.col("txn_amount")).otherwise(0)).alias(
            "deposits"
        ),
        F.sum(F.when(F.col("txn_type") == "CW", F.col("txn_amount")).otherwise(0)).alias(
            "withdrawals"
        ),
    )


def accounts_by_branch(bank: Bank) -> DataFrame:
    """Per home branch id: accounts (any status) and open accounts."""
    a = accounts(bank)
    return a.groupBy("brid").agg(
        F.count("acid").alias("a"),
        F.count(F.when(F.col("status") == "O", F.col("acid"))).alias("o"),
    )


def branch_figures(bank: Bank, ledger_figures: DataFrame | None = None) -> DataFrame:
    """One row per branch id with its account and ledger figures (NULL when none).

    ``ledger_figures`` replaces the per-branch ledger aggregate (columns of
    ``ledger_by_branch``), e.g. with figures a stream keeps current.
    """
    b = branches(bank).select("brid", "branch_name", "rid")
    figures = ledger_by_branch(bank) if ledger_figures is None else ledger_figures
    return b.join(accounts_by_branch(bank), "brid", "left").join(figures, "brid", "left")


# --- account and product reports -----------------------------------------


def account_details(bank: Bank) -> DataFrame:
    """Each account with its home branch name, product name and balance."""
    a = accounts(bank).select("acid", "name", "brid", "pid", "cbalance")
    b = branches(bank).select("brid", "branch_name")
    p = products(bank).select("pid", "product_name")
    return a.join(b, "brid", "inner").join(p, "pid", "inner").select(
        "acid", "name", "branch_name", "product_name", "cbalance"
    )


def accounts_per_branch(bank: Bank) -> DataFrame:
    """Accounts per branch name, namesakes merged, 0 for branches with none."""
    per_brid = accounts(bank).groupBy("brid").agg(F.count("acid").alias("a"))
    b = branches(bank).select("brid", "branch_name")
    return (
        b.join(per_brid, "brid", "left")
        .groupBy("branch_name")
        .agg(F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("total_accounts"))
    )


def balance_per_product(bank: Bank) -> DataFrame:
    """Sum of non-NULL balances per product name, over all statuses."""
    per_pid = accounts(bank).groupBy("pid").agg(
        F.sum("cbalance").alias("s"), F.count("acid").alias("n")
    )
    p = products(bank).select("pid", "product_name")
    return (
        p.join(per_pid, "pid", "inner")
        .groupBy("product_name")
        .agg(dec(F.sum("s"), 22).alias("total_product_balance"))
    )


def accounts_by_status(bank: Bank, status: str = "I") -> DataFrame:
    """Accounts whose normalized status equals the normalized parameter."""
    return (
        accounts(bank)
        .where(F.col("status") == F.lit(norm_code_value(status)))
        .select("acid", "name", "status")
    )


def txns_with_staff(bank: Bank) -> DataFrame:
    """Each ledger row with the name of the employee who handled it."""
    t = ledger(bank).select("tno", "dot", "txn_amount", "user_id")
    s = bank.staff.select("user_id", "user_name")
    return t.join(s, "user_id", "inner").select(
        "tno", "dot", "txn_amount", "user_name"
    )


def top_branches_by_volume(bank: Bank, k: int = 3) -> DataFrame:
    """The k branch names with the largest gross volume; ties by name."""
    per_brid = ledger(bank).groupBy("brid").agg(F.sum("txn_amount").alias("v"))
    b = branches(bank).select("brid", "branch_name")
    return (
        b.join(per_brid, "brid", "inner")
        .groupBy("branch_name")
        .agg(dec(F.sum("v"), 22).alias("total_volume"))
        .orderBy(F.desc_nulls_last("total_volume"), F.asc("branch_name"))
        .limit(k)
    )


def accounts_above_branch_avg(bank: Bank) -> DataFrame:
    """Accounts whose balance is strictly above their home branch's mean."""
    a = accounts(bank).select("acid", "name", "cbalance", "brid")
    stats = a.groupBy("brid").agg(
        F.sum("cbalance").alias("_s"), F.count("cbalance").alias("_n")
    )
    return (
        a.where(F.col("cbalance").isNotNull()).join(stats, "brid", "inner")
        .where(F.col("cbalance") * F.col("_n") > F.col("_s"))
        .select("acid", "name", "cbalance", "brid")
    )


def deposits_by_region(bank: Bank) -> DataFrame:
    """Cash deposits per region of the branch where they happened."""
    per_brid = (
        ledger(bank, where=F.upper(F.trim("txn_type")) == "CD")
        .groupBy("brid")
        .agg(F.sum("txn_amount").alias("d"))
    )
    b = branches(bank).select("brid", "rid")
    r = regions(bank).select("rid", "region_name")
    return (
        per_brid.join(b, "brid", "inner")
        .join(r, "rid", "inner")
        .groupBy("region_name")
        .agg(dec(F.sum("d"), 22).alias("total_deposits"))
    )


def frequent_customers(bank: Bank, more_than: int = 3) -> DataFrame:
    """Accounts with strictly more than ``more_than`` ledger rows."""
    counts = (
        ledger(bank)
        .groupBy("acid")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .where(F.col("transaction_count") > more_than)
    )
    return accounts(bank).select("acid", "name").join(counts, "acid", "inner")


def running_balance(bank: Bank) -> DataFrame:
    """Each ledger row with its account's running net cash flow (RANGE frame)."""
    t = ledger(bank).select("tno", "acid", "dot", "txn_type", "txn_amount")
    out = running_totals_over_ledger(t, bank.txn, "acid", "dot", "running_balance", signed_amount())
    return out.select(
        "tno", "acid", "dot", "txn_type", "txn_amount", dec("running_balance", 22)
    )


def top_txn_per_branch(bank: Bank) -> DataFrame:
    """The largest transaction(s) of each known branch id, one row per tie.

    The rank filter runs before the shuffle too, where each task keeps only its own top rows.
    """
    b = branches(bank).select("brid", "branch_name")
    t = ledger(bank).select("tno", "brid", "txn_amount").where(F.col("txn_amount").isNotNull()).join(b, "brid", "left_semi")
    top = t.withColumn("_rank", F.rank().over(Window.partitionBy("brid").orderBy(F.desc("txn_amount")))).where(F.col("_rank") == 1)
    return top.join(b, "brid", "inner").select(
        "brid", "branch_name", "tno", F.col("txn_amount").alias("max_txn_amount")
    )


# --- branch views ---------------------------------------------------------


def branch_performance(bank: Bank, fanout: bool = False) -> DataFrame:
    """Per branch id: ledger rows, gross volume and accounts held.

    With ``fanout`` the transaction figures are multiplied by max(a, 1), as
    the original view's join of accounts and transactions does.
    """
    f = branch_figures(bank)
    n = F.coalesce(F.col("n"), F.lit(0))
    a = F.coalesce(F.col("a"), F.lit(0))
    m = F.greatest(a, F.lit(1)) if fanout else F.lit(1)
    return f.select(
        "brid",
        "branch_name",
        (n * m).cast("bigint").alias("total_transactions"),
        dec(F.col("volume") * m, 22).alias("total_volume"),
        a.cast("bigint").alias("active_customers"),
    )


def rank_by_volume(perf: DataFrame, volume: str = "total_volume") -> DataFrame:
    """Rank with gaps, highest volume first; NULL volumes share the last rank.

    One row per branch, so the single-partition global window sorts a table
    bounded by the branch master, not by the ledger.
    """
    w = Window.orderBy(F.desc_nulls_last(volume))
    return perf.withColumn("performance_rank", F.rank().over(w).cast("int"))


def branch_ranking(bank: Bank, fanout: bool = False) -> DataFrame:
    """Branches ranked by gross volume (fan-out volumes with ``fanout``)."""
    return rank_by_volume(branch_performance(bank, fanout)).select(
        "brid", "branch_name", "total_volume", "performance_rank"
    )


def branch_report(
    bank: Bank, fanout: bool = False, ledger_figures: DataFrame | None = None
) -> DataFrame:
    """Management summary per branch name, namesakes merged.

    With ``fanout`` the figures of the original view: ledger figures times
    max(a, 1) and open accounts times max(n, 1), per branch id.
    """
    f = branch_figures(bank, ledger_figures)
    n = F.coalesce(F.col("n"), F.lit(0))
    a = F.coalesce(F.col("a"), F.lit(0))
    o = F.coalesce(F.col("o"), F.lit(0))
    m = F.greatest(a, F.lit(1)) if fanout else F.lit(1)
    mo = F.greatest(n, F.lit(1)) if fanout else F.lit(1)
    per_brid = f.select(
        "branch_name",
        a.alias("a"),
        (o * mo).alias("o"),
        (F.col("volume") * m).alias("volume"),
        (n * m).alias("n"),
        (F.col("deposits") * m).alias("deposits"),
        (F.col("withdrawals") * m).alias("withdrawals"),
    )
    zero = F.lit(0)
    return per_brid.groupBy("branch_name").agg(
        F.sum("a").cast("bigint").alias("total_accounts"),
        F.sum("o").cast("bigint").alias("active_accounts"),
        dec(F.sum("volume"), 22).alias("total_txn_volume"),
        F.sum("n").cast("bigint").alias("total_txn_count"),
        dec(F.coalesce(F.sum("deposits"), zero), 22).alias("total_deposits"),
        dec(F.coalesce(F.sum("withdrawals"), zero), 22).alias("total_withdrawals"),
    )


# --- trends, segments, top lists -----------------------------------------

_TRUNC = {"month": "month", "week": "week", "quarter": "quarter", "year": "year"}


def period_start(period: str, ts: str = "dot"):
    d = F.to_date(F.col(ts))
    if period == "day":
        return d
    if period not in _TRUNC:
        raise ValueError(f"unknown period {period!r}")
    return F.trunc(d, _TRUNC[period])


def _flow_aggs():
    t, amt = F.col("txn_type"), F.col("txn_amount")
    dep = F.sum(F.when(t == "CD", amt).otherwise(0))
    wd = F.sum(F.when(t == "CW", amt).otherwise(0))
    return [
        dec(dep, 22).alias("total_deposits"),
        dec(wd, 22).alias("total_withdrawals"),
        dec(dep - wd, 23).alias("net_flow"),
        F.count(F.lit(1)).alias("txn_count"),
    ]


def credit_debit_trend(bank: Bank, period: str = "month") -> DataFrame:
    """Deposits, withdrawals, net flow and row count per calendar period."""
    t = ledger(bank).withColumn("period_start", period_start(period))
    return t.groupBy("period_start").agg(*_flow_aggs())


def branch_credit_debit_trend(bank: Bank, period: str = "month") -> DataFrame:
    """Deposits, withdrawals, net flow and row count per branch and period."""
    t = ledger(bank).withColumn("period_start", period_start(period))
    return t.groupBy("brid", "period_start").agg(*_flow_aggs())


def peak_periods(bank: Bank, period: str = "day", k: int = 10) -> DataFrame:
    """The k busiest periods by count, then volume, then period."""
    t = ledger(bank)
    if period == "day":
        g = t.groupBy(F.to_date("dot").alias("period_start")).agg(
            F.count(F.lit(1)).alias("txn_count"),
            dec(F.sum("txn_amount"), 22).alias("total_volume"),
        )
        g = g.withColumn("hour_of_day", F.lit(None).cast("int"))
        order = "period_start"
    elif period == "hour":
        g = t.groupBy(F.hour("dot").cast("int").alias("hour_of_day")).agg(
            F.count(F.lit(1)).alias("txn_count"),
            dec(F.sum("txn_amount"), 22).alias("total_volume"),
        )
        g = g.withColumn("period_start", F.lit(None).cast("date"))
        order = "hour_of_day"
    else:
        raise ValueError(f"unknown period {period!r}")
    return (
        g.orderBy(F.desc("txn_count"), F.desc_nulls_last("total_volume"), F.asc(order))
        .limit(k)
        .select("period_start", "hour_of_day", "txn_count", "total_volume")
    )


def account_activity(bank: Bank) -> DataFrame:
    """Per account in the ledger: row count, gross volume and net cash flow."""
    return ledger(bank).groupBy("acid").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("txn_amount").alias("total_volume"),
        F.sum(signed_amount()).alias("ledger_net"),
        F.max("dot").alias("last_dot"),
    )


def customer_segments(
    bank: Bank,
    balance_cuts=(0, 10000, 100000, 1000000),
    activity_cuts=(1, 10, 50),
) -> DataFrame:
    """Balance band and activity band of every account, idle ones included."""
    act = ledger(bank).groupBy("acid").agg(F.count(F.lit(1)).alias("txn_count"))
    a = accounts(bank).select("acid", "cbalance").join(act, "acid", "left")
    n = F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint")
    bal = F.col("cbalance")
    balance_band = F.lit(0)
    for c in balance_cuts:
        balance_band = balance_band + F.when(bal >= money(c), 1).otherwise(0)
    activity_band = F.lit(0)
    for c in activity_cuts:
        activity_band = activity_band + F.when(n >= F.lit(c), 1).otherwise(0)
    return a.select(
        "acid",
        n.alias("txn_count"),
        F.when(bal.isNull(), F.lit(None)).otherwise(balance_band).cast("int").alias("balance_band"),
        activity_band.cast("int").alias("activity_band"),
    )


def high_value_customers(bank: Bank, k: int = 10) -> DataFrame:
    """The k accounts with the largest balance (ties by acid), with activity.

    The top k are chosen first (a bounded top-k), so only their ledger rows
    are aggregated, through a broadcast of k keys.
    """
    top = (
        accounts(bank)
        .where(F.col("cbalance").isNotNull())
        .select("acid", "name", "cbalance")
        .orderBy(F.desc("cbalance"), F.asc("acid"))
        .limit(k)
    )
    keys = F.broadcast(top.select("acid"))
    act = (
        ledger(bank)
        .select("acid", "txn_amount")
        .join(keys, "acid", "left_semi")
        .groupBy("acid")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            dec(F.sum("txn_amount"), 22).alias("total_volume"),
        )
    )
    return top.join(F.broadcast(act), "acid", "left").select(
        "acid",
        "name",
        "cbalance",
        F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint").alias("txn_count"),
        "total_volume",
    )


def staff_txn_summary(bank: Bank) -> DataFrame:
    """Per employee: ledger rows handled, their volume and branches served."""
    from ..sources.bank import staff

    per_user = ledger(bank).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        dec(F.sum("txn_amount"), 22).alias("total_volume"),
        F.count_distinct("brid").alias("branches_served"),
    )
    return staff(bank).join(per_user, "user_id", "left").select(
        "user_id",
        "user_name",
        "designation",
        F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint").alias("txn_count"),
        "total_volume",
        F.coalesce(F.col("branches_served"), F.lit(0)).cast("bigint").alias("branches_served"),
    )


def idle_accounts(bank: Bank, since="2025-01-01 00:00:00") -> DataFrame:
    """Accounts with no ledger row at or after ``since``, with their last activity."""
    from ..functions.codes import ts_literal

    last = ledger(bank).groupBy("acid").agg(F.max("dot").alias("last_dot"))
    a = accounts(bank).select("acid", "name", "status")
    return (
        a.join(last, "acid", "left")
        .where(F.col("last_dot").isNull() | (F.col("last_dot") < ts_literal(since)))
        .select("acid", "name", "status", "last_dot")
    )


def balance_reconciliation(bank: Bank) -> DataFrame:
    """Stored balance against the net cash flow the ledger implies."""
    net = ledger(bank).groupBy("acid").agg(F.sum(signed_amount()).alias("ledger_net"))
    a = accounts(bank).select("acid", "cbalance")
    ln = dec(F.coalesce(F.col("ledger_net"), F.lit(0)), 22)
    return a.join(net, "acid", "left").select(
        "acid",
        "cbalance",
        ln.alias("ledger_net"),
        dec(F.col("cbalance") - ln, 23).alias("difference"),
    )


def cross_branch_activity(bank: Bank) -> DataFrame:
    """Per account: how much of its activity happens away from its home branch.

    The ledger is reduced to one row per account, piece of it and branch before the
    home branch is attached, so no task gathers the rows of a busy account.
    """
    home = accounts(bank).select("acid", F.col("brid").alias("home_brid"))
    t = ledger_by_account(bank, frequent_keys(bank.txn, "acid"), "brid")
    t = t.groupBy("acid", PIECE, "brid").agg(F.count(F.lit(1)).alias("_n")).join(home, "acid", "inner")
    per = t.groupBy("acid").agg(
        F.sum("_n").alias("txn_count"),
        F.sum(F.when(F.col("brid") != F.col("home_brid"), F.col("_n"))).alias("away_count"),
        F.count_distinct("brid").alias("branches_used"),
    )
    n = F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint")
    away = F.coalesce(F.col("away_count"), F.lit(0)).cast("bigint")
    return home.join(per, "acid", "left").select(
        "acid",
        "home_brid",
        n.alias("txn_count"),
        away.alias("away_count"),
        F.when(n > 0, away.cast("double") / n).alias("away_share"),
        F.coalesce(F.col("branches_used"), F.lit(0)).cast("bigint").alias("branches_used"),
    )


def account_statement_by_month(bank: Bank) -> DataFrame:
    """Per account and calendar month with activity: flows and month-end balance.

    ``closing_balance`` is the running net cash flow (deposits minus
    withdrawals; cheques move nothing) through the end of the month, the
    ledger-implied balance a monthly statement prints. The ledger is first
    reduced to one row per (account, month) by a partial aggregate, so the
    running-sum window sorts one row per account-month and the settlement
    account's rows never meet in one task. Rows without a date belong to no
    month and are left out.
    """
    t = ledger(bank, where=F.col("dot").isNotNull()).select("acid", "dot", "txn_type", "txn_amount")
    monthly = t.groupBy("acid", F.trunc(F.to_date("dot"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(F.when(F.col("txn_type") == "CD", F.col("txn_amount"))).alias("credits"),
        F.sum(F.when(F.col("txn_type") == "CW", F.col("txn_amount"))).alias("debits"),
        F.sum(signed_amount()).alias("net"),
    )
    upto = Window.partitionBy("acid").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "acid",
        "month",
        "txn_count",
        dec(F.coalesce(F.col("credits"), F.lit(0)), 22).alias("credits"),
        dec(F.coalesce(F.col("debits"), F.lit(0)), 22).alias("debits"),
        dec("net", 22).alias("net"),
        dec(F.sum("net").over(upto), 22).alias("closing_balance"),
    )
