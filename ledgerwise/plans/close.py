"""The day-end close: transfers, then adjustments, one new snapshot and a report per branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.codes import dec
from ..operators.posting import adjust_balances_guarded, post_transfers_guarded
from ..sources.bank import accounts, branches, ledger, load_bank, table_locations, table_path
from ..sources.snapshot import is_committed, write_snapshot
from .posting import NEW_LEGS, OUTCOMES, posted_legs, posting_tables

ADJUSTED = "adjustment_decided"
ADJUSTMENT_REJECTED = "adjustment_rejected"


def close_day(spark: SparkSession, source_path: str, out_path: str, posted_at) -> str:
    """Post the bank's transfers and adjustments under the overdraft guard into a new snapshot.

    Requests and adjustments that the source snapshot has decided already are left out, and a
    finished snapshot is not written again, so nothing is applied twice.
    """
    if is_committed(spark, out_path):
        return out_path
    bank, source = load_bank(spark, source_path), table_locations(spark, source_path)
    for name, table, key in (("transfer_request", OUTCOMES, "request_id"), ("balance_adjustment", ADJUSTED, "seq")):
        if table in source:
            decided = spark.read.parquet(*source[table]).select(key).distinct()
            rows = getattr(bank, name)
            bank = bank.with_tables(**{name: rows.join(decided, key, "left_anti").select(rows.columns)})
    posting = post_transfers_guarded(bank, posted_at)
    account = posting.account.checkpoint()
    balances, rejected = adjust_balances_guarded(bank.with_tables(account=account))
    tables = posting_tables(bank, posting) | {
        S.ACCOUNT: account.drop("cbalance").join(balances, "acid").select(account.columns),
        ADJUSTED: bank.balance_adjustment.select("seq"),
        ADJUSTMENT_REJECTED: rejected,
    }
    kept = {t: places for t, places in source.items() if t != S.ACCOUNT}
    kept[S.TXN] = source[S.TXN] + [table_path(out_path, NEW_LEGS)]
    return write_snapshot(spark, tables, out_path, kept, unique=[S.TXN] if bank.ledger_unique else [])


def branch_day_report(spark: SparkSession, path: str) -> DataFrame:
    """Per branch of a closed snapshot: balances held, transfers accepted that day, and all activity."""
    bank = load_bank(spark, path)
    held = accounts(bank).groupBy("brid").agg(dec(F.sum("cbalance"), 22).alias("total_balance"))
    # Every accepted transfer has one withdrawal leg.
    accepted = posted_legs(spark, path).where("txn_type = 'CW'").groupBy("brid").agg(F.count(F.lit(1)).alias("accepted"))
    activity = ledger(bank).groupBy("brid").agg(
        F.count(F.lit(1)).alias("n"), dec(F.sum("txn_amount"), 22).alias("total_txn_volume")
    )
    known = branches(bank).select("brid", "branch_name")
    return known.join(held, "brid", "left").join(accepted, "brid", "left").join(activity, "brid", "left").select(
        "brid",
        "branch_name",
        "total_balance",
        F.coalesce("accepted", F.lit(0)).alias("accepted_transfers"),
        F.coalesce("n", F.lit(0)).alias("total_txn_count"),
        "total_txn_volume",
    )
