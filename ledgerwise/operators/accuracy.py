"""How well the fraud screens agree with the analysts' verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..sources.bank import Bank, fraud_reviews, ledger
from .fraud import branch_daily_spikes, high_frequency_accounts, large_withdrawals, txn_spike_flags
from .fraud_sql import BRANCH_DAILY_SPIKES_SQL, HIGH_FREQUENCY_ACCOUNTS_SQL, LARGE_WITHDRAWALS_SQL, TXN_SPIKE_FLAGS_SQL
from .reports_sql import CLEAN_VIEWS

SCREENS = ("high_frequency", "large_withdrawal", "branch_spike", "txn_spike")

FRAUD_SCREEN_ACCURACY_SQL = f"""
WITH {CLEAN_VIEWS},
judged AS (
  SELECT t.tno, r.is_fraud,
         t.acid IN (SELECT acid FROM ({HIGH_FREQUENCY_ACCOUNTS_SQL})) AS high_frequency,
         t.tno IN (SELECT tno FROM ({LARGE_WITHDRAWALS_SQL})) AS large_withdrawal,
         EXISTS (SELECT 1 FROM ({BRANCH_DAILY_SPIKES_SQL}) d
                 WHERE d.brid = t.brid AND d.txn_date = CAST(t.dot AS DATE)) AS branch_spike,
         t.tno IN (SELECT tno FROM ({TXN_SPIKE_FLAGS_SQL}) WHERE security_status <> 'Normal') AS txn_spike
  FROM ledger t JOIN fraud_review r ON r.tno = t.tno WHERE r.is_fraud IS NOT NULL),
flags AS (
  SELECT is_fraud, unnest(['high_frequency', 'large_withdrawal', 'branch_spike', 'txn_spike', 'any']) AS rule,
         unnest([high_frequency, large_withdrawal, branch_spike, txn_spike,
                 high_frequency OR large_withdrawal OR branch_spike OR txn_spike]) AS flag
  FROM judged)
SELECT rule, COUNT(*) FILTER (flag) AS flagged, COUNT(*) FILTER (flag AND is_fraud) AS flagged_frauds,
       COUNT(*) FILTER (NOT flag AND is_fraud) AS missed_frauds,
       COUNT(*) FILTER (flag AND is_fraud) / NULLIF(COUNT(*) FILTER (flag), 0)::DOUBLE AS precision_rate,
       COUNT(*) FILTER (flag AND is_fraud) / NULLIF(COUNT(*) FILTER (is_fraud), 0)::DOUBLE AS recall_rate
FROM flags GROUP BY rule
"""


def fraud_screen_accuracy(bank: Bank) -> DataFrame:
    """Per screen, and for ``any`` of them: its flags, the frauds among them and those it missed.

    Only transactions with a verdict count. Precision and recall are NULL when nothing was
    flagged or nothing was a fraud.
    """
    verdicts = fraud_reviews(bank).where(F.col("is_fraud").isNotNull()).select("tno", "is_fraud")
    judged = ledger(bank).select("tno", "acid", "brid", F.to_date("dot").alias("txn_date")).join(verdicts, "tno")
    found = {
        "high_frequency": high_frequency_accounts(bank).select("acid"),
        "large_withdrawal": large_withdrawals(bank).select("tno"),
        "branch_spike": branch_daily_spikes(bank).select("brid", "txn_date"),
        "txn_spike": txn_spike_flags(bank).where(F.col("security_status") == S.SPIKE_FLAG).select("tno"),
    }
    for rule, keys in found.items():
        judged = judged.join(keys.distinct().withColumn(rule, F.lit(True)), keys.columns, "left")
    flags = {rule: F.col(rule).isNotNull() for rule in SCREENS}
    flags["any"] = F.coalesce(*SCREENS).isNotNull()

    def counts(rule: str, flag: Column) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(flag).alias("flagged"),
            F.count_if(flag & F.col("is_fraud")).alias("flagged_frauds"),
            F.count_if(~flag & F.col("is_fraud")).alias("missed_frauds"),
        )

    rules = judged.agg(F.array(*[counts(rule, flag) for rule, flag in flags.items()]).alias("rules"))
    return rules.select(F.inline("rules")).select(
        "*",
        F.try_divide("flagged_frauds", "flagged").alias("precision_rate"),
        F.try_divide("flagged_frauds", F.col("flagged_frauds") + F.col("missed_frauds")).alias("recall_rate"),
    )
