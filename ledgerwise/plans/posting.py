"""Posting jobs that write their results as a new bank snapshot.

A posting run writes, under a new folder: the account table with the new
balances, the ledger with the new legs appended, the rejected requests and
every request's outcome, then the manifest. The result is a deterministic
function of the input snapshot and the posting time, so a rerun after a stop
rewrites the same rows; once the manifest exists, a rerun reads the
finished snapshot instead of posting again, so no request is ever posted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S
from ..operators.posting import Posting, post_transfers, post_transfers_guarded
from ..sources.bank import Bank, read_table, table_locations, table_path
from ..sources.snapshot import is_committed, write_snapshot

REJECTED = "transfer_rejected"
OUTCOMES = "transfer_outcome"
NEW_LEGS = "transfer_legs"


def posting_tables(bank: Bank, posting: Posting) -> dict[str, DataFrame]:
    """The tables a posting run writes: new balances, new legs and decisions."""
    return {
        S.ACCOUNT: posting.account,
        NEW_LEGS: posting.legs,
        REJECTED: posting.rejected,
        OUTCOMES: posting.outcomes,
    }


def run_posting(
    spark: SparkSession,
    bank: Bank,
    out_path: str,
    guarded: bool,
    posted_at="2026-01-01 00:00:00",
    source_path: str | None = None,
) -> str:
    """Post the bank's transfer requests into a new snapshot at ``out_path``.

    With ``source_path`` (the folder the bank was loaded from), the new
    snapshot's ledger is the source ledger's files plus the new legs, and
    the unchanged tables point at their source files; nothing is copied.
    Without it, the ledger is written out whole. Requests that an earlier
    posting into the source snapshot has decided are not posted again.
    """
    if not is_committed(spark, out_path):
        src = table_locations(spark, source_path) if source_path else {}
        if OUTCOMES in src:
            decided = spark.read.parquet(*src[OUTCOMES]).select("request_id").distinct()
            bank = bank.with_tables(transfer_request=bank.transfer_request.join(decided, "request_id", "left_anti").select(bank.transfer_request.columns))
        posting = (post_transfers_guarded if guarded else post_transfers)(bank, posted_at)
        tables = posting_tables(bank, posting)
        if source_path is None:
            tables[S.TXN] = bank.txn.unionByName(posting.legs)
            write_snapshot(spark, tables, out_path)
        else:
            refs = {t: locs for t, locs in src.items() if t not in (S.ACCOUNT,)}
            refs[S.TXN] = src[S.TXN] + [table_path(out_path, NEW_LEGS)]
            # New legs are numbered above the ledger's largest tno, so a
            # unique ledger stays unique.
            unique = [S.TXN] if bank.ledger_unique else []
            write_snapshot(spark, tables, out_path, refs, unique=unique)
    return out_path


def posted_accounts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, S.ACCOUNT)


def posted_legs(spark: SparkSession, path: str) -> DataFrame:
    cols = [f.name for f in S.SCHEMAS[S.TXN].fields]
    return spark.read.parquet(f"{path}/{NEW_LEGS}.parquet").select(*cols)


def posted_outcomes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{OUTCOMES}.parquet")
