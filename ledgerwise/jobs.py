"""Runnable jobs: each takes a Spark session and a folder of bank tables.

These are the entry points a scheduler or notebook calls. Each loads the
bank from ``path`` with the declared schemas, runs one analysis with its
default parameters and returns the result as a lazy DataFrame. Jobs whose
work includes writing tables (snapshots, alert tables, clustered ledgers)
write under a fresh folder of the session's ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schema as S
from .operators import accuracy, approx, cohorts, fraud, learned, lookups, networks, posting, quality, reports
from .plans import checks, close, ingest, scorecard, views
from .plans import posting as posting_plan
from .streaming import ledger as stream
from .sources.bank import load_bank, branches
from .sources import address_index, clustered
from .sources.snapshot import work_dir, write_snapshot
from .sources.bank import table_path

# Parameters of the lookup jobs: the settlement account and one year.
LOOKUP_ACID = S.SETTLEMENT_ACID
RANGE_START = "2024-01-01"
RANGE_END = "2024-12-31"
POSTED_AT = "2026-01-01 00:00:00"


# --- accounts and branches -------------------------------------------------


def account_details(spark: SparkSession, path: str) -> DataFrame:
    return reports.account_details(load_bank(spark, path))


def accounts_per_branch(spark: SparkSession, path: str) -> DataFrame:
    return reports.accounts_per_branch(load_bank(spark, path))


def balance_per_product(spark: SparkSession, path: str) -> DataFrame:
    return reports.balance_per_product(load_bank(spark, path))


def accounts_by_status(spark: SparkSession, path: str) -> DataFrame:
    return reports.accounts_by_status(load_bank(spark, path))


def txns_with_staff(spark: SparkSession, path: str) -> DataFrame:
    return reports.txns_with_staff(load_bank(spark, path))


def top_branches_by_volume(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_branches_by_volume(load_bank(spark, path))


def accounts_above_branch_avg(spark: SparkSession, path: str) -> DataFrame:
    return reports.accounts_above_branch_avg(load_bank(spark, path))


def deposits_by_region(spark: SparkSession, path: str) -> DataFrame:
    return reports.deposits_by_region(load_bank(spark, path))


def frequent_customers(spark: SparkSession, path: str) -> DataFrame:
    return reports.frequent_customers(load_bank(spark, path))


def running_balance(spark: SparkSession, path: str) -> DataFrame:
    return reports.running_balance(load_bank(spark, path))


def top_txn_per_branch(spark: SparkSession, path: str) -> DataFrame:
    return reports.top_txn_per_branch(load_bank(spark, path))


def branch_performance(spark: SparkSession, path: str) -> DataFrame:
    bank = load_bank(spark, path)
    reports.branch_performance(bank).createOrReplaceTempView("branch_performance")
    return spark.table("branch_performance")


def branch_performance_fanout(spark: SparkSession, path: str) -> DataFrame:
    return reports.branch_performance(load_bank(spark, path), fanout=True)


def branch_ranking(spark: SparkSession, path: str) -> DataFrame:
    return reports.branch_ranking(load_bank(spark, path))


def branch_ranking_fanout(spark: SparkSession, path: str) -> DataFrame:
    return reports.branch_ranking(load_bank(spark, path), fanout=True)


def branch_report(spark: SparkSession, path: str) -> DataFrame:
    bank = load_bank(spark, path)
    reports.branch_report(bank).createOrReplaceTempView("branch_report")
    return spark.table("branch_report")


def branch_report_fanout(spark: SparkSession, path: str) -> DataFrame:
    return reports.branch_report(load_bank(spark, path), fanout=True)


def credit_debit_trend(spark: SparkSession, path: str) -> DataFrame:
    return reports.credit_debit_trend(load_bank(spark, path))


def branch_credit_debit_trend(spark: SparkSession, path: str) -> DataFrame:
    return reports.branch_credit_debit_trend(load_bank(spark, path))


def peak_periods(spark: SparkSession, path: str) -> DataFrame:
    return reports.peak_periods(load_bank(spark, path))


def customer_segments(spark: SparkSession, path: str) -> DataFrame:
    return reports.customer_segments(load_bank(spark, path))


def high_value_customers(spark: SparkSession, path: str) -> DataFrame:
    return reports.high_value_customers(load_bank(spark, path))


def staff_txn_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.staff_txn_summary(load_bank(spark, path))


def idle_accounts(spark: SparkSession, path: str) -> DataFrame:
    return reports.idle_accounts(load_bank(spark, path))


def balance_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return reports.balance_reconciliation(load_bank(spark, path))


def cross_branch_activity(spark: SparkSession, path: str) -> DataFrame:
    return reports.cross_branch_activity(load_bank(spark, path))


def account_statement_by_month(spark: SparkSession, path: str) -> DataFrame:
    return reports.account_statement_by_month(load_bank(spark, path))


def account_activity_cohorts(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.account_activity_cohorts(load_bank(spark, path))


# --- fraud screens ------------------------------------------------------------


def high_frequency_accounts(spark: SparkSession, path: str) -> DataFrame:
    return fraud.high_frequency_accounts(load_bank(spark, path))


def large_withdrawals(spark: SparkSession, path: str) -> DataFrame:
    return fraud.large_withdrawals(load_bank(spark, path))


def branch_daily_spikes(spark: SparkSession, path: str) -> DataFrame:
    return fraud.branch_daily_spikes(load_bank(spark, path))


def txn_spike_flags(spark: SparkSession, path: str) -> DataFrame:
    return fraud.txn_spike_flags(load_bank(spark, path))


def fraud_screen_alerts(spark: SparkSession, path: str) -> DataFrame:
    return scorecard.write_fraud_alerts(
        spark, load_bank(spark, path), work_dir(spark, "fraud_screen_alerts")
    )


def account_risk_profile(spark: SparkSession, path: str) -> DataFrame:
    return fraud.account_risk_profile(load_bank(spark, path))


def cheque_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return fraud.cheque_anomalies(load_bank(spark, path))


def txn_before_opening(spark: SparkSession, path: str) -> DataFrame:
    return fraud.txn_before_opening(load_bank(spark, path))


def review_backlog(spark: SparkSession, path: str) -> DataFrame:
    return fraud.review_backlog(load_bank(spark, path))


def dormant_reactivations(spark: SparkSession, path: str) -> DataFrame:
    return fraud.dormant_reactivations(load_bank(spark, path))


def fraud_screen_accuracy(spark: SparkSession, path: str) -> DataFrame:
    return accuracy.fraud_screen_accuracy(load_bank(spark, path))


def linked_accounts(spark: SparkSession, path: str) -> DataFrame:
    return networks.linked_accounts(load_bank(spark, path))


def branch_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return scorecard.write_branch_scorecard(
        spark, load_bank(spark, path), work_dir(spark, "branch_scorecard")
    )


# --- lookups ------------------------------------------------------------------


def txn_ledger(spark: SparkSession, path: str) -> DataFrame:
    return lookups.txn_ledger(load_bank(spark, path))


def account_history_since(spark: SparkSession, path: str) -> DataFrame:
    return lookups.account_history_since(load_bank(spark, path), LOOKUP_ACID)


def account_history_between(spark: SparkSession, path: str) -> DataFrame:
    return lookups.account_history_between(
        load_bank(spark, path), LOOKUP_ACID, RANGE_START, RANGE_END
    )


def customer_names_at_branch(spark: SparkSession, path: str) -> DataFrame:
    return lookups.customer_names_at_branch(load_bank(spark, path))


def accounts_used_at_branch(spark: SparkSession, path: str) -> DataFrame:
    return lookups.accounts_used_at_branch(load_bank(spark, path))


def accounts_by_address(spark: SparkSession, path: str) -> DataFrame:
    return lookups.accounts_by_address(load_bank(spark, path))


def accounts_by_indexed_address(spark: SparkSession, path: str) -> DataFrame:
    """Accounts by address pattern through an index of address pieces, which is built first."""
    index = address_index.build_address_index(load_bank(spark, path).account, work_dir(spark, "address_index"))
    return address_index.accounts_by_address(spark, index)


def account_balance(spark: SparkSession, path: str) -> DataFrame:
    return lookups.account_balance(load_bank(spark, path), LOOKUP_ACID)


def account_statement(spark: SparkSession, path: str) -> DataFrame:
    return lookups.account_statement(
        load_bank(spark, path), LOOKUP_ACID, RANGE_START, RANGE_END
    )


# --- data quality, snapshots, views ------------------------------------------


def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_primary_keys(load_bank(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_foreign_keys(load_bank(spark, path))


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_not_null(load_bank(spark, path))


def check_domains(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_domains(load_bank(spark, path))


def check_types(spark: SparkSession, path: str) -> DataFrame:
    return quality.check_types(load_bank(spark, path))


def data_quality_violations(spark: SparkSession, path: str) -> DataFrame:
    """All violations, as a table of a snapshot that also holds the bank's tables, which stay where they are."""
    return spark.read.parquet(table_path(checks.write_violations(spark, path, work_dir(spark, "data_quality")), checks.VIOLATIONS))


def bank_snapshot_ingest(spark: SparkSession, path: str) -> DataFrame:
    return ingest.bank_snapshot_ingest(
        spark, load_bank(spark, path), work_dir(spark, "snapshot_ingest")
    )


def cluster_ledger(spark: SparkSession, path: str) -> DataFrame:
    bank = load_bank(spark, path)
    out = work_dir(spark, "clustered")
    clustered.cluster_ledger(spark, lookups.txn_ledger(bank), branches(bank), out)
    return clustered.read_clustered_ledger(spark, out)


def publish_bank_views(spark: SparkSession, path: str) -> DataFrame:
    return views.publish_bank_views(spark, path, work_dir(spark, "views"))


# --- posting ------------------------------------------------------------------
# A run writes a snapshot into a fresh folder of spark.checkpoint.dir, or into
# ``out``: a finished run found there is read, not posted again.


def _posted(spark: SparkSession, path: str, guarded: bool, out: str | None) -> str:
    bank = load_bank(spark, path)
    name = "guarded_posting" if guarded else "posting"
    return posting_plan.run_posting(
        spark, bank, out or work_dir(spark, name), guarded, POSTED_AT, source_path=path
    )


def post_transfers(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = _posted(spark, path, guarded=False, out=out)
    return posting_plan.posted_accounts(spark, out).select("acid", "cbalance", "ubalance")


def post_transfers_ledger(spark: SparkSession, path: str) -> DataFrame:
    return posting.post_transfers(load_bank(spark, path), POSTED_AT).legs


def rejected_transfers(spark: SparkSession, path: str) -> DataFrame:
    return posting.rejected_transfers(load_bank(spark, path))


def post_transfers_guarded(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = _posted(spark, path, guarded=True, out=out)
    return posting_plan.posted_accounts(spark, out).select("acid", "cbalance", "ubalance")


def post_transfers_guarded_ledger(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = _posted(spark, path, guarded=True, out=out)
    return posting_plan.posted_legs(spark, out)


def guarded_transfer_outcomes(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    out = _posted(spark, path, guarded=True, out=out)
    return posting_plan.posted_outcomes(spark, out)


def adjust_balances(spark: SparkSession, path: str) -> DataFrame:
    bank = load_bank(spark, path)
    out = work_dir(spark, "adjusted")
    new = bank.account.drop("cbalance").join(posting.adjust_balances(bank), "acid", "inner")
    write_snapshot(spark, {S.ACCOUNT: new.select(*bank.account.columns)}, out)
    return spark.read.parquet(table_path(out, S.ACCOUNT)).select("acid", "cbalance")


def _guarded_adjustment_run(spark: SparkSession, path: str) -> str:
    bank = load_bank(spark, path)
    out = work_dir(spark, "adjusted_guarded")
    balances, rejected = posting.adjust_balances_guarded(bank)
    new = bank.account.drop("cbalance").join(balances, "acid", "inner")
    write_snapshot(
        spark,
        {S.ACCOUNT: new.select(*bank.account.columns), "adjustment_rejected": rejected},
        out,
    )
    return out


def adjust_balances_guarded(spark: SparkSession, path: str) -> DataFrame:
    out = _guarded_adjustment_run(spark, path)
    return spark.read.parquet(table_path(out, S.ACCOUNT)).select("acid", "cbalance")


def rejected_adjustments(spark: SparkSession, path: str) -> DataFrame:
    out = _guarded_adjustment_run(spark, path)
    return spark.read.parquet(table_path(out, "adjustment_rejected"))


def day_end_close(spark: SparkSession, path: str) -> DataFrame:
    return close.branch_day_report(spark, close.close_day(spark, path, work_dir(spark, "day_end"), POSTED_AT))


def negative_balance_violations(spark: SparkSession, path: str) -> DataFrame:
    return posting.negative_balance_violations(load_bank(spark, path))


# --- approximate aggregates, samples, learned models --------------------------


def approx_distinct_accounts_by_branch_day(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_distinct_accounts_by_branch_day(load_bank(spark, path))


def approx_amount_quantiles_by_branch(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_amount_quantiles_by_branch(load_bank(spark, path))


def approx_heavy_hitter_accounts(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_heavy_hitter_accounts(load_bank(spark, path))


def audit_sample_by_branch(spark: SparkSession, path: str) -> DataFrame:
    return approx.audit_sample_by_branch(load_bank(spark, path))


def fraud_model_train(spark: SparkSession, path: str) -> DataFrame:
    """Train on reviews before the cut-off, store the model, report its quality."""
    bank = load_bank(spark, path)
    out = work_dir(spark, "fraud_model")
    model, data = learned.train_fraud_model(bank, f"{out}/model")
    return learned.model_report(spark, model, data)


def fraud_model_score(spark: SparkSession, path: str) -> DataFrame:
    """Score every ledger row; the model is stored next to the scores."""
    bank = load_bank(spark, path)
    out = work_dir(spark, "fraud_scores")
    profile = learned.account_profile(bank)
    model, _ = learned.train_fraud_model(bank, f"{out}/model", profile=profile)
    scores = learned.fraud_scores(model, learned.fraud_features(bank, profile))
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def customer_segments_learned(spark: SparkSession, path: str) -> DataFrame:
    return learned.customer_segments_learned(load_bank(spark, path))


# --- streams ------------------------------------------------------------------
# Each stream reads the stored table as its feed and runs until it has caught
# up; its sinks and checkpoint live in a fresh folder of spark.checkpoint.dir,
# or in ``out``, where a stopped stream goes on from what it has done.


def stream_ledger_ingest(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return stream.stream_ledger_ingest(spark, path, out or work_dir(spark, "stream_ingest"))


def stream_running_balance(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return stream.stream_running_balance(spark, path, out or work_dir(spark, "stream_running"))


def stream_branch_daily_totals(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return stream.stream_branch_daily_totals(spark, path, out or work_dir(spark, "stream_days"))


def stream_large_withdrawal_alerts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return stream.stream_large_withdrawal_alerts(
        spark, load_bank(spark, path), path, out or work_dir(spark, "stream_alerts")
    )


def stream_account_txn_counts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return stream.stream_account_txn_counts(spark, path, out or work_dir(spark, "stream_counts"))


def stream_transfer_posting(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return stream.stream_transfer_posting(
        spark, load_bank(spark, path), path, out or work_dir(spark, "stream_posting"), POSTED_AT
    )


def stream_spike_flags(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return stream.stream_spike_flags(spark, path, out or work_dir(spark, "stream_flags"))


def stream_branch_report(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return stream.stream_branch_report(
        spark, load_bank(spark, path), path, out or work_dir(spark, "stream_report")
    )
