"""Batches appended to a small bank, the day-end close, and networks of accounts."""

from __future__ import annotations

import pytest

from ledgerwise import schema as S
from ledgerwise.operators.networks import linked_accounts
from ledgerwise.plans.close import branch_day_report, close_day
from ledgerwise.plans.inserts import append_rows, append_txns, refused_name
from ledgerwise.sources.bank import load_bank, table_path
from ledgerwise.sources.files import exists
from ledgerwise.sources.snapshot import save_bank, work_dir

from .fixtures import d, request, small_bank, ts


def test_accounts_given_as_text_are_added_once(spark):
    rows = [
        (201, "New", "1 Road", " p1", "sa", "2025-01-02", "10", "o"),
        (11, "Stored already", "1 Road", "P1", "SA", "2025-01-02", "10", "O"),
        (202, "No branch", "1 Road", "ZZZ", "SA", "2025-01-02", "10", "O"),
        (203, "No date", "1 Road", "P1", "SA", "soon", "10", "O"),
    ]
    batch = spark.createDataFrame(rows, "acid long, name string, address string, brid string, pid string, doo string, cbalance string, status string")
    source = save_bank(spark, small_bank(spark), work_dir(spark, "bank"))
    out = append_rows(spark, source, S.ACCOUNT, batch, work_dir(spark, "rows"))
    new = {r.acid: r for r in load_bank(spark, out).account.collect()}
    assert len(new) == 6
    assert tuple(new[201]) == (201, "New", "1 Road", "P1", "SA", ts("2025-01-02"), d(10), None, "O")
    refused = {r.acid: set(r.rules) for r in spark.read.parquet(table_path(out, refused_name(S.ACCOUNT))).collect()}
    assert refused == {11: {"stored_key:acid"}, 202: {"orphan:brid"}, 203: {"type:doo", "not_null:doo"}}
    # Nothing that is stored already is written again.
    assert not exists(spark, table_path(out, S.TXN)) and not exists(spark, table_path(out, S.ACCOUNT))
    again = append_rows(spark, out, S.ACCOUNT, batch, work_dir(spark, "rows"))
    assert load_bank(spark, again).account.count() == 6 and load_bank(spark, again).txn.count() == 9


@pytest.mark.parametrize(
    "table, good, bad, rule",
    [
        (S.PRODUCT, ("GD", "Gold"), ("SA", "Silver"), "stored_key:pid"),
        (S.REGION, (40, "East"), (50, None), "not_null:region_name"),
        (S.BRANCH, ("P6", "Mill", "Lane 4", 10), ("P7", "Moor", "Lane 5", 99), "orphan:rid"),
        (S.STAFF, (3, "Vic Ash", "o"), (4, "Wes Kay", "Z"), "domain:designation"),
    ],
)
def test_other_master_tables_take_batches_too(spark, table, good, bad, rule):
    source = save_bank(spark, small_bank(spark), work_dir(spark, "bank"))
    out = append_rows(spark, source, table, spark.createDataFrame([good, bad, good], S.SCHEMAS[table]), work_dir(spark, "rows"))
    before, after = (load_bank(spark, p).tables()[table] for p in (source, out))
    assert [r[0] for r in after.subtract(before).collect()] == [good[0]] and after.count() == before.count() + 1
    assert spark.read.parquet(table_path(out, refused_name(table))).first().rules == [rule]


def test_transactions_are_numbered_on_from_the_ledger(spark):
    rows = [(7, 11, "P1", "cd", "2025-01-02", "5", 1), (3, 11, "P1", "CD", "2025-01-02", "5", 1), (5, 999, "P1", "CD", "2025-01-02", "5", 1)]
    batch = spark.createDataFrame(rows, "line long, acid long, brid string, txn_type string, dot string, txn_amount string, user_id long")
    source, path = save_bank(spark, small_bank(spark), work_dir(spark, "bank")), work_dir(spark, "txns")
    for _ in range(2):
        out = append_txns(spark, source, batch, "line", path)
    new = load_bank(spark, out).txn.where("tno > 9").orderBy("tno").collect()
    assert [(r.tno, r.txn_type, r.txn_amount, r.chq_no) for r in new] == [(10, "CD", d(5), None), (11, "CD", d(5), None)]
    assert spark.read.parquet(table_path(out, refused_name(S.TXN))).first().rules == ["orphan:acid"]
    assert not exists(spark, table_path(out, S.TXN))


def test_a_day_is_closed_once(spark):
    bank = small_bank(spark, transfer_request=[request(1, 11, 12, 700), request(2, 11, 12, 700)], balance_adjustment=[(1, 11, d(-200)), (2, 11, d(-200))])
    source = save_bank(spark, bank, work_dir(spark, "bank"))
    first = close_day(spark, source, work_dir(spark, "close"), "2025-06-02 00:00:00")
    report = {r.brid: tuple(r)[2:] for r in branch_day_report(spark, first).collect()}
    assert report["P1"] == (d(3800), 1, 7, d(11400))
    assert report["P3"] == (None, 0, 0, None)
    second = close_day(spark, first, work_dir(spark, "close"), "2025-06-03 00:00:00")
    report = {r.brid: tuple(r)[2:] for r in branch_day_report(spark, second).collect()}
    assert report["P1"] == (d(3800), 0, 7, d(11400))


def test_transfers_join_accounts_into_networks(spark):
    requests = [request(1, 13, 12, 5), request(2, 11, 12, 7), request(3, 14, 14, 1), request(4, 14, 999, 1)]
    found = {tuple(r) for r in linked_accounts(small_bank(spark, transfer_request=requests)).collect()}
    assert found == {(a, 11, 3, 2, d(12)) for a in (11, 12, 13)}
