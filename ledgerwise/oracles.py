"""Reference SQL per job, for checking the Spark results with DuckDB.

Each statement runs over the stored tables registered as views under their
table names (``bank_txn``, ``bank_account`` ...), with the jobs' default
parameters. Jobs without an entry (learned models, samples, approximate
sketches, guarded transfers, streams, jobs that write files) are checked by
property and model tests instead.
"""

from __future__ import annotations

from .operators import accuracy, cohorts, fraud_sql, lookups_sql, posting_sql, quality_sql


def oracle_queries() -> dict[str, str]:
    return {
        "account_activity_cohorts": cohorts.ACCOUNT_ACTIVITY_COHORTS_SQL,
        "fraud_screen_accuracy": accuracy.FRAUD_SCREEN_ACCURACY_SQL,
        "high_frequency_accounts": fraud_sql.HIGH_FREQUENCY_ACCOUNTS_SQL,
        "large_withdrawals": fraud_sql.LARGE_WITHDRAWALS_SQL,
        "branch_daily_spikes": fraud_sql.BRANCH_DAILY_SPIKES_SQL,
        "txn_spike_flags": fraud_sql.TXN_SPIKE_FLAGS_SQL,
        "fraud_screen_alerts": fraud_sql.FRAUD_SCREEN_ALERTS_SQL,
        "account_risk_profile": fraud_sql.ACCOUNT_RISK_PROFILE_SQL,
        "branch_scorecard": fraud_sql.BRANCH_SCORECARD_SQL,
        "cheque_anomalies": fraud_sql.CHEQUE_ANOMALIES_SQL,
        "txn_before_opening": fraud_sql.TXN_BEFORE_OPENING_SQL,
        "review_backlog": fraud_sql.REVIEW_BACKLOG_SQL,
        "dormant_reactivations": fraud_sql.DORMANT_REACTIVATIONS_SQL,
        "txn_ledger": lookups_sql.TXN_LEDGER_SQL,
        "cluster_ledger": lookups_sql.TXN_LEDGER_SQL,
        "account_history_since": lookups_sql.ACCOUNT_HISTORY_SINCE_SQL,
        "account_history_between": lookups_sql.ACCOUNT_HISTORY_BETWEEN_SQL,
        "customer_names_at_branch": lookups_sql.CUSTOMER_NAMES_AT_BRANCH_SQL,
        "accounts_used_at_branch": lookups_sql.ACCOUNTS_USED_AT_BRANCH_SQL,
        "accounts_by_address": lookups_sql.ACCOUNTS_BY_ADDRESS_SQL,
        "accounts_by_indexed_address": lookups_sql.ACCOUNTS_BY_ADDRESS_SQL,
        "account_balance": lookups_sql.ACCOUNT_BALANCE_SQL,
        "account_statement": lookups_sql.ACCOUNT_STATEMENT_SQL,
        "check_primary_keys": quality_sql.CHECK_PRIMARY_KEYS_SQL,
        "check_foreign_keys": quality_sql.CHECK_FOREIGN_KEYS_SQL,
        "check_not_null": quality_sql.CHECK_NOT_NULL_SQL,
        "check_domains": quality_sql.CHECK_DOMAINS_SQL,
        "check_types": quality_sql.CHECK_TYPES_SQL,
        "data_quality_violations": quality_sql.DATA_QUALITY_VIOLATIONS_SQL,
        "rejected_transfers": posting_sql.REJECTED_TRANSFERS_SQL,
        "post_transfers": posting_sql.POST_TRANSFERS_SQL,
        "post_transfers_ledger": posting_sql.POST_TRANSFERS_LEDGER_SQL,
        "negative_balance_violations": posting_sql.NEGATIVE_BALANCE_VIOLATIONS_SQL,
        "adjust_balances": posting_sql.ADJUST_BALANCES_SQL,
        "adjust_balances_guarded": posting_sql.ADJUST_BALANCES_GUARDED_SQL,
        "rejected_adjustments": posting_sql.REJECTED_ADJUSTMENTS_SQL,
    }
