"""Networks of accounts that transfers connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import dec
from ..functions.components import connected_components
from ..sources.bank import Bank
from .posting import validate_requests


def linked_accounts(bank: Bank) -> DataFrame:
    """Every account with a valid transfer to or from another one, and its network's totals.

    A network holds all accounts that transfers join, however long the chain; ``group_id``
    is its smallest account number. Transfers of an account to itself link nothing.
    """
    valid = validate_requests(bank).where(F.col("reason").isNull() & (F.col("from_acid") != F.col("to_acid")))
    transfers = valid.select("from_acid", "to_acid", "amount").checkpoint()
    member = connected_components(transfers, "from_acid", "to_acid").select(
        F.col("node").alias("acid"), F.col("component").alias("group_id")
    )
    sizes = member.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    per_sender = transfers.groupBy(F.col("from_acid").alias("acid")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    moved = per_sender.join(member, "acid").groupBy("group_id").agg(
        F.sum("n").alias("group_transfers"), dec(F.sum("amount"), 22).alias("group_amount")
    )
    return member.join(sizes.join(moved, "group_id"), "group_id").select(
        "acid", "group_id", "group_size", "group_transfers", "group_amount"
    )
