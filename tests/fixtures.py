"""One small made-up bank, built around the cases that results are worked out for by hand.

- Two branches share the name Dock, and one of them belongs to no region; Fort and Hill are idle.
- Two customers share a name. One account is overdrawn, and one has no balance.
- Account 11 has two transactions at the same moment, a cheque, and a withdrawal far above its mean.
- Transactions 6 and 7 are equally large, and account 13 also deposits away from home.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerwise import schema as S
from ledgerwise.sources.bank import Bank


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(v) -> Decimal | None:
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


def account(acid: int, name: str | None, brid: str, pid: str, balance, status: str, address: str = "Elm Row 1"):
    return (acid, name, address, brid, pid, ts("2022-05-05"), d(balance), d(balance), status)


def txn(tno: int, when: str, acid: int, brid: str, kind: str, amount, cheque: int | None = None):
    return (tno, ts(when), acid, brid, kind, cheque, ts(when) if cheque else None, d(amount), 1)


def request(rid: int, src: int, dst: int, amount, user=1, brid="P1"):
    return (rid, ts("2025-06-01 12:00:00"), src, dst, d(amount), user, brid)


PRODUCTS = [("SA", "Savings"), ("LN", "Loan"), ("JR", "Junior")]
REGIONS = [(10, "North"), (20, "South"), (30, "West")]
BRANCHES = [("P1", "Park", "Gate 1", 10), ("P2", "Dock", "Pier 8", 20), ("P3", "Fort", "Wall 3", 10), ("P4", "Dock", "Pier 9", None), ("P5", "Hill", "Top 2", 30)]
STAFF = [(1, "Sam Poole", "T"), (2, "Uma Rao", "M")]
ACCOUNTS = [
    account(11, "Eve Stone", "P1", "SA", 1000, "O", "Old PIER house"),
    account(12, "Eve Stone", "P1", "SA", 3000, "I"),
    account(13, "Raj Patel", "P2", "LN", -500, "O"),
    account(14, "Ana Cruz", "P4", "SA", 700, "O", "pier 7"),
    account(15, "Kim Lee", "P1", "JR", None, "C"),
]
TXNS = [
    txn(1, "2024-01-10 09:00", 11, "P1", "CD", 600),
    txn(2, "2024-01-10 09:00", 11, "P1", "CW", 100),
    txn(3, "2024-01-11 00:00", 11, "P1", "COD", 250, cheque=77),
    txn(4, "2024-02-01 10:00", 11, "P1", "CW", 9000),
    txn(5, "2024-01-10 00:00", 13, "P2", "CD", 40),
    txn(6, "2024-01-12 00:00", 13, "P4", "CD", 40),
    txn(7, "2024-01-12 08:30", 14, "P4", "CW", 40),
    txn(8, "2024-01-12 00:00", 12, "P1", "CD", 50),
    txn(9, "2024-03-05 00:00", 11, "P2", "CW", 2000),
]
TABLES = {
    "product": PRODUCTS, "region": REGIONS, "branch": BRANCHES, "staff": STAFF, "account": ACCOUNTS, "txn": TXNS,
    "transfer_request": None, "balance_adjustment": None,
}


def small_bank(spark, **tables) -> Bank:
    """The bank above, with the rows of some tables replaced or added."""
    names = {"product": S.PRODUCT, "region": S.REGION, "branch": S.BRANCH, "staff": S.STAFF, "account": S.ACCOUNT, "txn": S.TXN,
             "transfer_request": S.TRANSFER_REQUEST, "balance_adjustment": S.BALANCE_ADJUSTMENT}
    rows = TABLES | tables
    return Bank(**{k: None if rows[k] is None else spark.createDataFrame(rows[k], S.SCHEMAS[names[k]]) for k in names})
