"""Approximate aggregates stay within their stated error; samples are reproducible."""

from __future__ import annotations

import math

import pytest

from ledgerwise.operators import approx
from ledgerwise.sources.bank import load_bank

from .compare import duckdb_over
from .fixtures import small_bank

LEDGER = """
WITH ledger AS (SELECT DISTINCT tno, dot, acid, upper(trim(brid)) AS brid, txn_amount FROM bank_txn)
"""


@pytest.fixture(scope="module")
def bank(spark, sf001):
    return load_bank(spark, sf001)


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_over(sf001)


def test_distinct_accounts_within_five_percent(bank, duck):
    exact = dict(
        ((b, t), n)
        for b, t, n in duck.execute(
            LEDGER + "SELECT brid, CAST(dot AS DATE), COUNT(DISTINCT acid) FROM ledger GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r["brid"], r["txn_date"]): r["approx_accounts"] for r in approx.approx_distinct_accounts_by_branch_day(bank).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_one_percent_of_rank(bank, duck):
    amounts: dict = {}
    for b, a in duck.execute(LEDGER + "SELECT brid, txn_amount FROM ledger").fetchall():
        amounts.setdefault(b, []).append(float(a))
    rows = approx.approx_amount_quantiles_by_branch(bank).collect()
    assert {r["brid"] for r in rows} == amounts.keys()
    for r in rows:
        xs = amounts[r["brid"]]
        n = len(xs)
        assert r["txn_count"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            below = sum(1 for x in xs if x < v)
            at_or_below = sum(1 for x in xs if x <= v)
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n


def test_heavy_hitters(bank, duck):
    phi, eps = 0.001, 0.0001
    counts = dict(duck.execute(LEDGER + "SELECT acid, COUNT(*) FROM ledger GROUP BY acid").fetchall())
    n = sum(counts.values())
    got = {r["acid"]: r["approx_count"] for r in approx.approx_heavy_hitter_accounts(bank, phi, eps).collect()}
    assert {a for a, c in counts.items() if c > phi * n} <= got.keys()
    assert all(counts[a] >= (phi - eps) * n for a in got)
    assert all(abs(got[a] - counts[a]) <= eps * n for a in got)


def test_distinct_ignores_copies(spark):
    bank = small_bank(spark)
    copies = bank.txn.unionByName(bank.txn)
    a = {tuple(r) for r in approx.approx_distinct_accounts_by_branch_day(bank).collect()}
    b = {tuple(r) for r in approx.approx_distinct_accounts_by_branch_day(bank.with_tables(txn=copies)).collect()}
    assert a == b
