"""Loading the bank tables and the clean views every analysis starts from.

``load_bank`` scans each table with its declared schema, so a file whose
types drift fails at read time instead of deep inside a query. The clean
views (``products``, ``branches``, ``accounts``, ``staff``, ``ledger`` ...)
trim and upper-case code columns; ``ledger`` also keeps one row per
transaction number, because the feed re-delivers some rows as exact copies.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from .files import exists
from ..functions.codes import norm_code
from ..functions.skew import PIECE, by_piece


@dataclass(frozen=True)
class Bank:
    """The bank's tables as lazy DataFrames, as stored (codes not cleaned)."""

    product: DataFrame
    region: DataFrame
    branch: DataFrame
    staff: DataFrame
    account: DataFrame
    txn: DataFrame
    transfer_request: DataFrame | None = None
    balance_adjustment: DataFrame | None = None
    fraud_review: DataFrame | None = None
    # True when the stored ledger already holds each tno once (a cleaned snapshot).
    ledger_unique: bool = False

    def with_tables(self, **tables) -> "Bank":
        """A new Bank with some tables replaced (a new snapshot, not an update).

        A replaced ledger is not assumed to hold each tno once unless
        ``ledger_unique=True`` is passed with it.
        """
        if "txn" in tables and "ledger_unique" not in tables:
            tables["ledger_unique"] = False
        return replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        """Stored table name -> DataFrame for every table that is present."""
        out = {}
        for f in fields(self):
            if f.name not in TABLE_NAMES:
                continue
            df = getattr(self, f.name)
            if df is not None:
                out[TABLE_NAMES[f.name]] = df
        return out


# Bank attribute -> stored table name.
TABLE_NAMES = {
    "product": S.PRODUCT,
    "region": S.REGION,
    "branch": S.BRANCH,
    "staff": S.STAFF,
    "account": S.ACCOUNT,
    "txn": S.TXN,
    "transfer_request": S.TRANSFER_REQUEST,
    "balance_adjustment": S.BALANCE_ADJUSTMENT,
    "fraud_review": S.FRAUD_REVIEW,
}


def table_path(path: str, table: str) -> str:
    """Location of one table under a snapshot folder (file or directory)."""
    file = os.path.join(path, f"{table}.parquet")
    return file


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(S.SCHEMAS[table]).parquet(table_path(path, table))


MANIFEST = "_manifest"


def read_manifest(spark: SparkSession, path: str) -> list[tuple[str, str, bool]]:
    """(table, location, unique) rows of a snapshot's manifest; empty when there is none.

    ``unique`` marks a ledger location whose rows hold each key once.
    """
    manifest = os.path.join(path, MANIFEST)
    if not exists(spark, os.path.join(manifest, "_SUCCESS")):
        return []
    rows = spark.read.json(manifest).collect()
    return [(r["table_name"], r["location"], bool(r.asDict().get("unique") or False)) for r in rows]


def table_locations(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Where each table of a snapshot folder lives.

    A snapshot written with a manifest lists one or more locations per table
    (an appended-to ledger keeps its earlier files where they are); a plain
    folder holds ``<table>.parquet`` per table.
    """
    listed: dict[str, list[str]] = {}
    for table, location, _ in read_manifest(spark, path):
        listed.setdefault(table, []).append(location)
    for table in TABLE_NAMES.values():
        if table not in listed and exists(spark, table_path(path, table)):
            listed[table] = [table_path(path, table)]
    return listed


def unique_tables(spark: SparkSession, path: str) -> set[str]:
    """Tables of a snapshot whose every location is marked unique in the manifest."""
    marks: dict[str, bool] = {}
    for table, _, unique in read_manifest(spark, path):
        marks[table] = marks.get(table, True) and unique
    return {t for t, u in marks.items() if u}


def load_bank(spark: SparkSession, path: str, optional: bool = True) -> Bank:
    """Scan the bank tables under ``path`` with their declared schemas.

    The six master tables are required. The request, adjustment and review
    tables are loaded when present (``optional=True``) and left as None
    otherwise. A table with several locations is read as their union. A
    cleaned snapshot's ledger is marked unique, so analyses skip its
    de-duplication shuffle.
    """
    where = table_locations(spark, path)
    kwargs: dict = {}
    for attr, table in TABLE_NAMES.items():
        locations = where.get(table) or [table_path(path, table)]
        required = table in S.MASTER_TABLES
        if required or not optional or table in where:
            reader = spark.read.schema(S.SCHEMAS[table])
            kwargs[attr] = reader.parquet(*locations)
        else:
            kwargs[attr] = None
    kwargs["ledger_unique"] = S.TXN in unique_tables(spark, path)
    return Bank(**kwargs)


def normalize_codes(df: DataFrame, table: str) -> DataFrame:
    """Trim and upper-case the code columns of a table, keeping column order."""
    codes = set(S.CODE_COLUMNS.get(table, ()))
    return df.select(
        [norm_code(c).alias(c) if c in codes else F.col(c) for c in df.columns]
    )


def products(bank: Bank) -> DataFrame:
    return normalize_codes(bank.product, S.PRODUCT)


def regions(bank: Bank) -> DataFrame:
    return bank.region


def branches(bank: Bank) -> DataFrame:
    return normalize_codes(bank.branch, S.BRANCH)


def staff(bank: Bank) -> DataFrame:
    return normalize_codes(bank.staff, S.STAFF)


def accounts(bank: Bank) -> DataFrame:
    return normalize_codes(bank.account, S.ACCOUNT)


def ledger(bank: Bank, where: Column | None = None) -> DataFrame:
    """The ledger with one row per ``tno`` and normalized codes.

    Re-delivered rows are exact copies, so keeping any one row per ``tno``
    is exact. The deduplication hashes on ``tno`` (spread evenly, unlike
    ``acid`` or ``brid``), and Catalyst prunes the columns a query does not
    use before the shuffle. ``where`` filters the stored rows before the
    deduplication, which is exact for the same reason and lets a filter on
    a bare column reach the Parquet scan.
    """
    t = bank.txn if where is None else bank.txn.where(where)
    t = normalize_codes(t, S.TXN)
    return t if bank.ledger_unique else t.dropDuplicates(["tno"])


def ledger_by_account(bank: Bank, frequent: DataFrame, *columns: str) -> DataFrame:
    """Columns of the ledger, shuffled once by account and piece (see ``functions.skew``).

    Copies of a row have its account and ``tno``, so they meet in one piece and are dropped there.
    """
    t = by_piece(normalize_codes(bank.txn.select("tno", "acid", *columns), S.TXN), "acid", frequent, "tno")
    return t if bank.ledger_unique else t.dropDuplicates(["acid", PIECE, "tno"])


def transfer_requests(bank: Bank) -> DataFrame:
    """Transfer requests, one per ``request_id`` (copies are exact)."""
    if bank.transfer_request is None:
        raise ValueError("the bank has no transfer_request table")
    return normalize_codes(bank.transfer_request, S.TRANSFER_REQUEST).dropDuplicates(
        ["request_id"]
    )


def adjustments(bank: Bank) -> DataFrame:
    if bank.balance_adjustment is None:
        raise ValueError("the bank has no balance_adjustment table")
    return bank.balance_adjustment


def fraud_reviews(bank: Bank) -> DataFrame:
    if bank.fraud_review is None:
        raise ValueError("the bank has no fraud_review table")
    return bank.fraud_review
