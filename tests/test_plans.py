"""Physical plans: filters reach the scan, columns are pruned, nothing runs on one task.

These are the properties that keep the jobs fast at cluster scale: a lookup
reads only matching row groups, the de-duplication shuffle carries only the
columns a report uses, no plan pairs rows without a key or calls Python per
row, and no window over the ledger or accounts collapses to one partition.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from pyspark.sql import functions as F

from ledgerwise import schema as S
from ledgerwise.operators import reports
from ledgerwise.sources.bank import load_bank
from ledgerwise.sources.snapshot import write_table

from .compare import scanned_rows


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def unbounded_single_task_gathers(p: str) -> list[str]:
    """Plan nodes that move rows into one partition, other than a global aggregate.

    A global aggregate (such as a scalar ``max`` subquery) gathers one
    partial result per partition, a single column per aggregate: bounded by
    the partition count. Any other single-partition exchange gathers rows.
    """
    bad = []
    for node in p.split("\n\n"):
        if "SinglePartition" not in node:
            continue
        inputs = [line for line in node.splitlines() if line.startswith("Input [")]
        partial_buffer = inputs and all(
            line.startswith("Input [1]: [") and "#" in line and "," not in line for line in inputs
        )
        if not partial_buffer:
            bad.append(node)
    return bad


@pytest.fixture(scope="module")
def bank(spark, sf0001):
    return load_bank(spark, sf0001)


def test_reports_read_only_the_columns_they_use(bank):
    p = plan(reports.top_branches_by_volume(bank))
    assert "ReadSchema: struct<tno:bigint,brid:string,txn_amount:decimal(12,2)>" in p
    p = plan(reports.deposits_by_region(bank))
    assert "chq_no" not in p and "user_id" not in p


def test_small_dimensions_are_broadcast(bank):
    p = plan(reports.branch_report(bank))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p or "BroadcastExchange" in p


def test_fanout_report_never_joins_accounts_with_transactions(bank):
    p = plan(reports.branch_report(bank, fanout=True))
    # Both sides are aggregated per branch before any join.
    assert p.count("HashAggregate") >= 4


def test_account_lookups_skip_row_groups_of_an_unsorted_ledger(spark, tmp_path):
    rows = spark.range(200_000).select(*[
        {"tno": F.col("id"), "acid": F.xxhash64("id") % 10**12}.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in S.SCHEMAS[S.TXN].fields
    ])
    path = str(tmp_path / "ledger")
    write_table(rows.repartition(8), path)
    wanted = rows.where("tno = 77").first()["acid"]
    found = spark.read.schema(S.SCHEMAS[S.TXN]).parquet(path).where(F.col("acid") == wanted)
    assert [r["tno"] for r in found.collect()] == [77]
    assert scanned_rows(found) <= 60_000


def test_running_balance_shuffles_the_ledger_once_after_deduplication(bank):
    # Exchanges of whole rows by account; totals of accounts and chunks are aggregated before theirs.
    nodes = [n for n in plan(reports.running_balance(bank)).split("\n\n") if ") Exchange" in n[:20] and "hashpartitioning(acid" in n]
    assert sum("txn_amount" in n and "tno#" in n for n in nodes) == 1
    assert all("tno#" in n or "count" in n or "sum" in n or "_total" in n for n in nodes)


def test_top_transactions_are_ranked_before_the_shuffle(bank):
    p = plan(reports.top_txn_per_branch(bank))
    assert p.count("Arguments: [brid#") and "Partial" in p and p.count("WindowGroupLimit") >= 2


def test_single_task_check_catches_an_unpartitioned_window(bank):
    from pyspark.sql import Window

    whole = bank.txn.select("tno", "txn_amount").withColumn(
        "rank", F.row_number().over(Window.orderBy("txn_amount"))
    )
    assert unbounded_single_task_gathers(plan(whole))
    newest = bank.txn.select("tno").withColumn("newest", bank.txn.agg(F.max("dot")).scalar())
    assert not unbounded_single_task_gathers(plan(newest))
