"""Results worked out by hand on a small made-up bank, before and after a transfer."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from ledgerwise import schema as S
from ledgerwise.operators import fraud, posting, reports
from ledgerwise.plans.posting import run_posting
from ledgerwise.sources.bank import load_bank
from ledgerwise.sources.snapshot import save_bank, work_dir

from .fixtures import ACCOUNTS, account, d, request, small_bank

REPORT = ("total_accounts", "active_accounts", "total_txn_volume", "total_txn_count", "total_deposits", "total_withdrawals")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def by(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect()}


@pytest.fixture(scope="module")
def bank(spark):
    return small_bank(spark)


def test_balances_and_accounts(bank):
    assert by(reports.accounts_per_branch(bank), "branch_name", "total_accounts") == {"Park": 3, "Dock": 2, "Fort": 0, "Hill": 0}
    totals = by(reports.balance_per_product(bank), "product_name", "total_product_balance")
    assert totals == {"Savings": d(4700), "Loan": d(-500), "Junior": None}
    # Park's mean is 2000, as the account without a balance does not count.
    assert rows(reports.accounts_above_branch_avg(bank), "acid", "cbalance", "brid") == [(12, d(3000), "P1")]


def test_volumes_of_branches_and_regions(bank):
    assert [tuple(r) for r in reports.top_branches_by_volume(bank).collect()] == [("Park", d(10000)), ("Dock", d(2120))]
    # The deposit at the branch without a region belongs to none.
    assert by(reports.deposits_by_region(bank), "region_name", "total_deposits") == {"North": d(650), "South": d(40)}
    ranks = by(reports.branch_ranking(bank), "brid", "performance_rank")
    assert ranks == {"P1": 1, "P2": 2, "P4": 3, "P3": 4, "P5": 4}


def test_top_transactions_keep_ties(bank):
    got = rows(reports.top_txn_per_branch(bank), "brid", "branch_name", "tno", "max_txn_amount")
    assert got == [("P1", "Park", 4, d(9000)), ("P2", "Dock", 9, d(2000)), ("P4", "Dock", 6, d(40)), ("P4", "Dock", 7, d(40))]


def test_branch_views_with_and_without_the_fan_out(bank):
    figures = ("total_transactions", "total_volume", "active_customers")
    plain, fanned = (by(reports.branch_performance(bank, f), "brid", *figures) for f in (False, True))
    assert plain == {"P1": (5, d(10000), 3), "P2": (2, d(2040), 1), "P3": (0, None, 0), "P4": (2, d(80), 1), "P5": (0, None, 0)}
    # Each of Park's transactions meets its three accounts.
    assert fanned == plain | {"P1": (15, d(30000), 3)}
    plain, fanned = (by(reports.branch_report(bank, f), "branch_name", *REPORT) for f in (False, True))
    assert plain["Park"] == (3, 1, d(10000), 5, d(650), d(9100)) and fanned["Park"] == (3, 5, d(30000), 15, d(1950), d(27300))
    assert plain["Dock"] == (2, 2, d(2120), 4, d(80), d(2040)) and fanned["Dock"] == (2, 4, d(2120), 4, d(80), d(2040))
    assert plain["Fort"] == fanned["Fort"] == (0, 0, None, 0, d(0), d(0))


def test_fraud_screens(bank):
    assert rows(reports.frequent_customers(bank), "acid", "transaction_count") == [(11, 5)]
    assert rows(fraud.high_frequency_accounts(bank), "acid", "txn_count") == [(11, 5)]
    # Exactly 2000 is not above 2000.
    assert rows(fraud.large_withdrawals(bank), "name", "txn_amount", "branch_name") == [("Eve Stone", d(9000), "Park")]
    spikes = [(r["branch_name"], str(r["txn_date"]), r["daily_total"], r["avg_daily_total"]) for r in fraud.branch_daily_spikes(bank).collect()]
    assert spikes == [("Park", "2024-02-01", d(9000), 2500.0)]
    flags = {r["tno"]: r["avg_account_txn"] for r in fraud.txn_spike_flags(bank).collect() if r["security_status"] == S.SPIKE_FLAG}
    assert flags == {4: 2390.0}


# --- posting ------------------------------------------------------------------


def test_an_unguarded_transfer_moves_money_and_adds_two_legs(spark):
    before = small_bank(spark, transfer_request=[request(1, 11, 13, 2600)])
    posted = posting.post_transfers(before, posted_at="2025-06-01 12:00:00")
    after = before.with_tables(account=posted.account, txn=before.txn.unionByName(posted.legs))
    assert by(after.account, "acid", "cbalance") == {11: d(-1600), 12: d(3000), 13: d(2100), 14: d(700), 15: None}
    assert rows(posted.legs, "tno", "acid", "txn_type", "brid") == [(10, 11, "CW", "P1"), (11, 13, "CD", "P1")]
    assert by(reports.branch_report(after), "branch_name", *REPORT)["Park"] == (3, 1, d(15200), 7, d(3250), d(11700))
    violations = [tuple(r)[:4] for r in posting.negative_balance_violations(before).collect()]
    assert violations == [(11, d(1000), d(-1600), "45000")]
    with pytest.raises(Exception, match="Insufficient Funds"):
        posting.negative_balance_violations(before, on_violation="raise").collect()


def test_guarded_transfers_follow_request_order(spark):
    requests = [
        request(1, 11, 12, 2500),  # more than 11 holds
        request(2, 11, 12, 1000),
        request(3, 12, 14, 1500),
        request(4, 14, 99, 10),
        request(5, 15, 11, 50),  # an unknown balance is never short
        request(6, 14, 13, 100),  # 13 would still be overdrawn
        request(7, 14, 13, 600),
        request(8, 11, 11, 60),  # 11 holds 50 by now
        request(9, 12, 11, None),
    ]
    posted = posting.post_transfers_guarded(small_bank(spark, transfer_request=requests), posted_at="2025-06-01 12:00:00")
    short = "insufficient_funds"
    assert by(posted.outcomes, "request_id", "reason") == {
        1: short, 2: None, 3: None, 4: "unknown_to_account", 5: None, 6: short, 7: None, 8: short, 9: "null_amount",
    }
    assert by(posted.account, "acid", "cbalance") == {11: d(50), 12: d(2500), 13: d(100), 14: d(1600), 15: None}
    assert [r[1:] for r in rows(posted.legs, "tno", "acid", "txn_type")] == [
        (11, "CW"), (12, "CD"), (12, "CW"), (14, "CD"), (15, "CW"), (11, "CD"), (14, "CW"), (13, "CD")
    ]


def test_guarded_adjustment_refuses_an_overdraft(spark):
    bank = small_bank(spark, balance_adjustment=[(1, 11, d(-1200)), (2, 11, d(-1000))])
    balances, rejected = posting.adjust_balances_guarded(bank)
    assert by(balances, "acid", "cbalance")[11] == d(0)
    assert rows(rejected, "seq", "reason") == [(1, "insufficient_funds")]


def test_overflowing_balance_fails_the_batch(spark):
    rich = [a for a in ACCOUNTS if a[0] != 12] + [account(12, "Rich", "P1", "SA", "9999999999.00", "O")]
    bank = small_bank(spark, account=rich, transfer_request=[request(1, 11, 12, Decimal("9999999999.99"))])
    with pytest.raises(Exception):
        posting.post_transfers(bank).account.collect()


def test_long_runs_of_adjustments_on_one_account_match_a_serial_model(spark):
    rnd = random.Random(3)
    deltas = [d(rnd.randint(-900, 880)) for _ in range(5000)]
    bank = small_bank(spark, balance_adjustment=[(i, 11, x) for i, x in enumerate(deltas)])
    balance, refused = d(1000), []
    for i, x in enumerate(deltas):
        if balance + x >= 0:
            balance += x
        else:
            refused.append((i, "insufficient_funds"))
    balances, rejected = posting.adjust_balances_guarded(bank)
    assert by(balances, "acid", "cbalance")[11] == balance
    assert rows(rejected, "seq", "reason") == refused


def test_posting_a_posted_snapshot_again_adds_nothing(spark):
    source, first, second = (work_dir(spark, "posted") for _ in range(3))
    save_bank(spark, small_bank(spark, transfer_request=[request(1, 11, 12, 100)]), source)
    run_posting(spark, load_bank(spark, source), first, True, source_path=source)
    run_posting(spark, load_bank(spark, first), second, True, source_path=first)
    assert [load_bank(spark, p).txn.count() for p in (source, first, second)] == [9, 11, 11]
    # A URI names the same snapshot.
    assert load_bank(spark, f"file://{first}").transfer_request.count() == 1
