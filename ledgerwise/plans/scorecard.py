"""Dashboard tables composed from several reports and screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import dec
from ..operators.fraud import branch_daily_spikes, fraud_screen_alerts
from ..operators.reports import branch_figures, rank_by_volume
from ..sources.bank import Bank, regions
from ..sources.snapshot import write_table


def branch_scorecard(bank: Bank) -> DataFrame:
    """Per branch id: region, accounts, ledger figures, volume rank and spike days."""
    f = branch_figures(bank)
    spikes = branch_daily_spikes(bank).groupBy("brid").agg(F.count(F.lit(1)).alias("spike_days"))
    r = regions(bank).select("rid", "region_name")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    perf = f.select(
        "brid",
        "branch_name",
        "rid",
        F.coalesce(F.col("a"), F.lit(0)).cast("bigint").alias("total_accounts"),
        F.coalesce(F.col("o"), F.lit(0)).cast("bigint").alias("active_accounts"),
        n.alias("total_txn_count"),
        dec(F.col("volume"), 22).alias("total_txn_volume"),
    )
    ranked = rank_by_volume(perf, "total_txn_volume")
    return (
        ranked.join(r, "rid", "left")
        .join(spikes, "brid", "left")
        .select(
            "brid",
            "branch_name",
            "region_name",
            "total_accounts",
            "active_accounts",
            "total_txn_count",
            "total_txn_volume",
            "performance_rank",
            F.coalesce(F.col("spike_days"), F.lit(0)).cast("bigint").alias("spike_days"),
        )
    )


def write_branch_scorecard(spark: SparkSession, bank: Bank, path: str) -> DataFrame:
    """Write the scorecard as a Parquet table for dashboards and read it back."""
    write_table(branch_scorecard(bank), path)
    return spark.read.parquet(path)


def write_fraud_alerts(spark: SparkSession, bank: Bank, path: str) -> DataFrame:
    """Write the alert table of the four fraud screens and read it back."""
    write_table(fraud_screen_alerts(bank), path)
    return spark.read.parquet(path)
