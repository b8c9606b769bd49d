"""Guarded posting equals applying the requests one at a time, in order.

The serial model below reads the sf0.01 tables with DuckDB and walks the
requests in ``request_id`` order in plain Python: the definition itself.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwise.operators import posting
from ledgerwise.sources.bank import load_bank

from .compare import assert_same_rows, duckdb_over
from .fixtures import d, request, small_bank


def serial(balances: dict, requests: list[tuple]) -> tuple[dict, dict]:
    """(final balances, request_id -> reason or None) by one-at-a-time application."""
    bal = dict(balances)
    outcome = {}
    for rid, src, dst, amount in requests:
        after_debit = None if bal[src] is None else bal[src] - amount
        if after_debit is not None and after_debit < 0:
            outcome[rid] = "insufficient_funds"
            continue
        before_credit = after_debit if src == dst else bal[dst]
        after_credit = None if before_credit is None else before_credit + amount
        if after_credit is not None and after_credit < 0:
            outcome[rid] = "insufficient_funds"
            continue
        bal[src] = after_debit
        bal[dst] = after_credit
        outcome[rid] = None
    return bal, outcome


@pytest.fixture(scope="module")
def model(sf001):
    duck = duckdb_over(sf001)
    balances = dict(duck.execute("SELECT acid, cbalance FROM bank_account").fetchall())
    valid = duck.execute(
        """
        SELECT DISTINCT request_id, from_acid, to_acid, amount FROM transfer_request
        WHERE amount IS NOT NULL
          AND from_acid IN (SELECT acid FROM bank_account)
          AND to_acid IN (SELECT acid FROM bank_account)
          AND user_id IN (SELECT user_id FROM bank_staff)
          AND upper(trim(brid)) IN (SELECT upper(trim(brid)) FROM bank_branch)
        ORDER BY request_id
        """
    ).fetchall()
    return serial(balances, valid)


def test_guarded_balances_equal_the_serial_model(spark, sf001, model):
    bal, _ = model
    got = posting.post_transfers_guarded(load_bank(spark, sf001)).account.select("acid", "cbalance")
    assert_same_rows(got.collect(), list(bal.items()), "balances")


def test_guarded_outcomes_equal_the_serial_model(spark, sf001, model):
    _, outcome = model
    got = {
        r["request_id"]: r["reason"]
        for r in posting.guarded_decisions(load_bank(spark, sf001)).collect()
        if r["reason"] in (None, "insufficient_funds")
    }
    assert got == outcome


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(11, 14),
            st.integers(11, 14),
            st.integers(-3000, 12000),
        ),
        min_size=1,
        max_size=12,
    )
)
def test_random_batches_match_the_serial_model(spark, batch):
    reqs = [request(i + 1, a, b, amt) for i, (a, b, amt) in enumerate(batch)]
    bank = small_bank(spark, transfer_request=reqs)
    start = {r["acid"]: r["cbalance"] for r in bank.account.collect()}
    bal, outcome = serial(start, [(r[0], r[2], r[3], r[4]) for r in reqs])
    p = posting.post_transfers_guarded(bank)
    assert {r["request_id"]: r["reason"] for r in p.outcomes.collect()} == outcome
    assert {r["acid"]: r["cbalance"] for r in p.account.collect()} == bal
    # Transfers move money, they never create it.
    assert sum(v for v in bal.values() if v is not None) == sum(v for v in start.values() if v is not None)
    accepted = sum(1 for v in outcome.values() if v is None)
    assert p.legs.count() == 2 * accepted


def test_later_rounds_decide_fewer_requests(spark):
    # One account runs dry at request 3; the other 40 pairs of accounts are never short.
    start = spark.createDataFrame([(a, d(10)) for a in range(82)], "acid long, cbalance decimal(12,2)")
    moves = [(r, 0, 1, 4) for r in range(1, 8)] + [(r, 2 + r % 80, 2 + (r + 1) % 80, 1) for r in range(8, 88)]
    rows = [(r, acid, d(sign * amount), d(0)) for r, a, b, amount in moves for acid, sign in ((a, -1), (b, 1))]
    legs = spark.createDataFrame(rows, "request_id long, acid long, delta decimal(12,2), extra decimal(12,2)")
    handled = []
    got = {r["request_id"] for r in posting.settle_in_order(legs, start, progress=handled.append).collect() if not r["accepted"]}
    _, outcome = serial({a: d(10) for a in range(82)}, [(r, a, b, d(m)) for r, a, b, m in moves])
    assert got == {r for r, reason in outcome.items() if reason} == {3, 4, 5, 6, 7}
    assert handled[0] == 87 and len(handled) > 1 and max(handled[1:]) <= 4


def test_unknown_balances_stay_unknown(spark):
    start = spark.createDataFrame([(1, None), (2, d(5)), (3, d(5))], "acid long, cbalance decimal(12,2)")
    rows = [(1, 1, d(-9), d(0)), (2, 2, d(-9), d(0)), (3, 2, None, d(0)), (4, 2, d(-9), d(0)), (5, 3, d(-4), d(0)), (5, 2, d(4), d(0)), (6, 3, d(-4), d(0))]
    legs = spark.createDataFrame(rows, "request_id long, acid long, delta decimal(12,2), extra decimal(12,2)")
    got = {r["request_id"]: r["accepted"] for r in posting.settle_in_order(legs, start).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: True, 6: False}


def test_round_limit_raises(spark):
    reqs = [request(1, 11, 12, 5000), request(2, 11, 12, 800)]
    bank = small_bank(spark, transfer_request=reqs)
    with pytest.raises(posting.RoundLimitReached):
        posting.guarded_decisions(bank, max_rounds=1).collect()


def test_adjustments_null_delta_makes_balance_null(spark):
    bank = small_bank(spark, balance_adjustment=[(1, 11, None), (2, 11, d(-5000)), (3, 999, d(1))])
    balances, rejected = posting.adjust_balances_guarded(bank)
    assert {r["acid"]: r["cbalance"] for r in balances.collect()}[11] is None
    assert [(r["seq"], r["reason"]) for r in rejected.collect()] == [(3, "unknown_account")]
    plain = {r["acid"]: r["cbalance"] for r in posting.adjust_balances(bank).collect()}
    assert plain[11] is None and plain[12] == Decimal("3000.00")
