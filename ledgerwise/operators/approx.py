"""Approximate aggregates and reproducible sampling for dashboards and audit.

* Distinct accounts per branch day are counted exactly. The promise is a
  5% bound on every group, and most branch days hold a handful of
  accounts, where one register collision of a HyperLogLog sketch already
  breaks it (a 16,384-register sketch merged two accounts of a two-account
  day in testing). Spark plans the exact count as a two-level aggregate on
  (branch, day, account), so duplicates collapse map-side and no task holds
  a group's account list. Exact copies cannot change a distinct count, so
  the ledger is not de-duplicated first.
* Amount quantiles use Spark's mergeable quantile summaries
  (``percentile_approx``) with a rank error of ``1 / accuracy``.
* Heavy hitters are found with exact counts: the per-account count is a
  partial (map-side) aggregate whose shuffle carries one row per account and
  partition, so the returned counts have no error at all.
* The audit sample keeps a row when a seeded hash of its ``tno`` falls below
  the fraction: each row is in or out independently of partitioning and
  re-delivery, so the same input and seed always give the same sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import norm_code
from ..operators.lookups import LEDGER_COLUMNS
from ..sources.bank import Bank, ledger

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_accounts_by_branch_day(bank: Bank) -> DataFrame:
    """Distinct accounts per (transaction branch, calendar date), within any error bound."""
    t = bank.txn.select(norm_code("brid").alias("brid"), "acid", "dot")
    return t.groupBy("brid", F.to_date("dot").alias("txn_date")).agg(
        F.count_distinct("acid").cast("double").alias("approx_accounts")
    )


def sketched_distinct_accounts_by_branch_day(bank: Bank, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of the same, for wide groups where a relative error is fine."""
    t = bank.txn.select(norm_code("brid").alias("brid"), "acid", "dot")
    return t.groupBy("brid", F.to_date("dot").alias("txn_date")).agg(
        F.approx_count_distinct("acid", rsd).cast("double").alias("approx_accounts")
    )


def approx_amount_quantiles_by_branch(
    bank: Bank, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact row count and approximate p50, p95, p99 of amounts per branch."""
    q = F.percentile_approx("txn_amount", [0.5, 0.95, 0.99], accuracy)
    return (
        ledger(bank)
        .groupBy("brid")
        .agg(F.count(F.lit(1)).alias("txn_count"), q.alias("_q"))
        .select(
            "brid",
            "txn_count",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p95"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def approx_heavy_hitter_accounts(bank: Bank, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Accounts holding more than ``phi`` of all ledger rows, with their counts.

    Counts are exact, which meets any error bound ``eps``.
    """
    t = ledger(bank).select("acid")
    total = t.agg(F.count(F.lit(1))).scalar()
    return (
        t.groupBy("acid")
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") > F.lit(phi) * total)
        .select("acid", F.col("c").cast("double").alias("approx_count"))
    )


def audit_sample_by_branch(bank: Bank, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of every branch's ledger rows, each row independently.

    The sample is drawn before de-duplication (copies share ``tno`` and so
    the decision), which shrinks the deduplication shuffle to the sample.
    """
    # 53 random bits of a seeded 64-bit hash, as a uniform number in [0, 1).
    bits = F.xxhash64(F.col("tno"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast("double") / float(1 << 53)
    return ledger(bank, where=u < F.lit(fraction)).select(*LEDGER_COLUMNS)
