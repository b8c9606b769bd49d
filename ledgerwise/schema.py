"""Declared schemas, keys, code lists and width rules of the bank tables.

Everything here is data: the loaders, the data-quality checks and the
snapshot writer all read their rules from these tables instead of repeating
them, so a rule changes in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()

# Stored table names, one Parquet file (or directory) per table.
PRODUCT = "bank_product"
REGION = "bank_region"
BRANCH = "bank_branch"
STAFF = "bank_staff"
ACCOUNT = "bank_account"
TXN = "bank_txn"
TRANSFER_REQUEST = "transfer_request"
BALANCE_ADJUSTMENT = "balance_adjustment"
FRAUD_REVIEW = "fraud_review"

MASTER_TABLES = (PRODUCT, REGION, BRANCH, STAFF, ACCOUNT, TXN)
# Tables of a fixed, small size at every data size (the planner broadcasts them).
FIXED_TABLES = (PRODUCT, REGION, BRANCH)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    PRODUCT: _struct(("pid", T.StringType()), ("product_name", T.StringType())),
    REGION: _struct(("rid", T.IntegerType()), ("region_name", T.StringType())),
    BRANCH: _struct(
        ("brid", T.StringType()),
        ("branch_name", T.StringType()),
        ("branch_address", T.StringType()),
        ("rid", T.IntegerType()),
    ),
    STAFF: _struct(
        ("user_id", T.LongType()),
        ("user_name", T.StringType()),
        ("designation", T.StringType()),
    ),
    ACCOUNT: _struct(
        ("acid", T.LongType()),
        ("name", T.StringType()),
        ("address", T.StringType()),
        ("brid", T.StringType()),
        ("pid", T.StringType()),
        ("doo", TS),
        ("cbalance", MONEY),
        ("ubalance", MONEY),
        ("status", T.StringType()),
    ),
    TXN: _struct(
        ("tno", T.LongType()),
        ("dot", TS),
        ("acid", T.LongType()),
        ("brid", T.StringType()),
        ("txn_type", T.StringType()),
        ("chq_no", T.LongType()),
        ("chq_date", TS),
        ("txn_amount", MONEY),
        ("user_id", T.LongType()),
    ),
    TRANSFER_REQUEST: _struct(
        ("request_id", T.LongType()),
        ("requested_at", TS),
        ("from_acid", T.LongType()),
        ("to_acid", T.LongType()),
        ("amount", MONEY),
        ("user_id", T.LongType()),
        ("brid", T.StringType()),
    ),
    BALANCE_ADJUSTMENT: _struct(
        ("seq", T.LongType()), ("acid", T.LongType()), ("delta", MONEY)
    ),
    FRAUD_REVIEW: _struct(
        ("tno", T.LongType()),
        ("reviewed_at", TS),
        ("analyst_id", T.LongType()),
        ("is_fraud", T.BooleanType()),
        ("note", T.StringType()),
    ),
}

# Primary key of each master table.
PRIMARY_KEYS: dict[str, str] = {
    PRODUCT: "pid",
    REGION: "rid",
    BRANCH: "brid",
    STAFF: "user_id",
    ACCOUNT: "acid",
    TXN: "tno",
}

# Code columns: compared and output trimmed and upper-cased.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    PRODUCT: ("pid",),
    BRANCH: ("brid",),
    STAFF: ("designation",),
    ACCOUNT: ("brid", "pid", "status"),
    TXN: ("brid", "txn_type"),
    TRANSFER_REQUEST: ("brid",),
}

# References: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    (BRANCH, "rid", REGION, "rid"),
    (ACCOUNT, "brid", BRANCH, "brid"),
    (ACCOUNT, "pid", PRODUCT, "pid"),
    (TXN, "acid", ACCOUNT, "acid"),
    (TXN, "brid", BRANCH, "brid"),
    (TXN, "user_id", STAFF, "user_id"),
)

# Required non-key columns.
NOT_NULL: dict[str, tuple[str, ...]] = {
    PRODUCT: ("product_name",),
    REGION: ("region_name",),
    BRANCH: ("branch_name", "branch_address"),
    STAFF: ("user_name", "designation"),
    ACCOUNT: ("name", "address", "brid", "pid", "doo", "status"),
    TXN: ("dot", "acid", "brid", "txn_type", "txn_amount", "user_id"),
}

# Allowed code values, after trimming and upper-casing.
DESIGNATIONS = ("M", "T", "C", "O")  # manager, teller, cashier, officer
STATUSES = ("O", "I", "C")  # open, inactive, closed
TXN_TYPES = ("CW", "CD", "COD")  # cash withdrawal, cash deposit, cheque

DOMAINS: dict[str, dict[str, tuple[str, ...]]] = {
    STAFF: {"designation": DESIGNATIONS},
    ACCOUNT: {"status": STATUSES},
    TXN: {"txn_type": TXN_TYPES},
}

# Declared widths in characters.
WIDTHS: dict[str, dict[str, int]] = {
    PRODUCT: {"pid": 2, "product_name": 25},
    REGION: {"region_name": 6},
    BRANCH: {"brid": 3, "branch_name": 30, "branch_address": 50},
    STAFF: {"user_name": 30, "designation": 1},
    ACCOUNT: {"name": 40, "address": 50, "brid": 3, "pid": 2, "status": 1},
    TXN: {"brid": 3, "txn_type": 3},
}

# Message and SQLSTATE of the overdraft guard.
OVERDRAFT_SQLSTATE = "45000"
OVERDRAFT_MESSAGE = "Insufficient Funds: Transaction denied to prevent negative balance."

# Label of a transaction that spikes above its account's mean.
SPIKE_FLAG = "FLAG: Potential Fraud (High Spike)"
SPIKE_NORMAL = "Normal"

# The pooled settlement account, the busiest account of the ledger.
SETTLEMENT_ACID = 299999000017
HEAD_OFFICE_BRID = "B00"
