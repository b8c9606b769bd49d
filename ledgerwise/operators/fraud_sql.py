"""Reference SQL (DuckDB dialect) for the fraud screens, used to test them."""

from .reports_sql import CLEAN_VIEWS

HIGH_FREQUENCY_ACCOUNTS_SQL = f"""
WITH {CLEAN_VIEWS}
SELECT acid, COUNT(*) AS txn_count FROM ledger GROUP BY acid HAVING COUNT(*) > 2
"""

LARGE_WITHDRAWALS_SQL = f"""
WITH {CLEAN_VIEWS}
SELECT t.tno, a.name, t.txn_amount, t.dot, b.branch_name
FROM ledger t JOIN account a ON a.acid = t.acid JOIN branch b ON b.brid = t.brid
WHERE t.txn_type = 'CW' AND t.txn_amount > 2000
"""

_DAILY = """
SELECT t.brid, b.branch_name, CAST(t.dot AS DATE) AS txn_date,
       SUM(t.txn_amount) AS daily_total,
       SUM(SUM(t.txn_amount)) OVER (PARTITION BY t.brid) AS s,
       COUNT(*) OVER (PARTITION BY t.brid) AS d
FROM ledger t JOIN branch b ON b.brid = t.brid
GROUP BY t.brid, b.branch_name, CAST(t.dot AS DATE)
"""

BRANCH_DAILY_SPIKES_SQL = f"""
WITH {CLEAN_VIEWS}, days AS ({_DAILY})
SELECT brid, branch_name, txn_date, daily_total, CAST(s AS DOUBLE) / d AS avg_daily_total
FROM days WHERE daily_total * d > 2 * s
"""

_SPIKES = """
SELECT tno, acid, dot, txn_amount,
       CAST(SUM(txn_amount) OVER w AS DOUBLE) / COUNT(txn_amount) OVER w AS avg_account_txn,
       CASE WHEN txn_amount * COUNT(txn_amount) OVER w > 2 * SUM(txn_amount) OVER w
            THEN 'FLAG: Potential Fraud (High Spike)' ELSE 'Normal' END AS security_status
FROM ledger WINDOW w AS (PARTITION BY acid)
"""

TXN_SPIKE_FLAGS_SQL = f"WITH {CLEAN_VIEWS} {_SPIKES}"

FRAUD_SCREEN_ALERTS_SQL = f"""
WITH {CLEAN_VIEWS}, days AS ({_DAILY}), spikes AS ({_SPIKES})
SELECT 'high_frequency' AS rule, CAST(acid AS VARCHAR) AS entity_key,
       CAST(NULL AS DATE) AS alert_date, CAST(NULL AS DECIMAL(22, 2)) AS amount
FROM ledger GROUP BY acid HAVING COUNT(*) > 2
UNION ALL
SELECT 'large_withdrawal', CAST(t.tno AS VARCHAR), CAST(t.dot AS DATE), t.txn_amount
FROM ledger t JOIN account a ON a.acid = t.acid JOIN branch b ON b.brid = t.brid
WHERE t.txn_type = 'CW' AND t.txn_amount > 2000
UNION ALL
SELECT 'branch_spike', brid, txn_date, daily_total FROM days WHERE daily_total * d > 2 * s
UNION ALL
SELECT 'txn_spike', CAST(tno AS VARCHAR), CAST(dot AS DATE), txn_amount
FROM spikes WHERE security_status <> 'Normal'
"""

ACCOUNT_RISK_PROFILE_SQL = f"""
WITH {CLEAN_VIEWS}, spikes AS ({_SPIKES}),
act AS (SELECT acid, COUNT(*) AS n, SUM(txn_amount) AS v FROM ledger GROUP BY acid)
SELECT a.acid, COALESCE(act.n, 0) AS txn_count, act.v AS total_volume,
       (SELECT COUNT(*) FROM ledger t JOIN branch b ON b.brid = t.brid
         WHERE t.acid = a.acid AND t.txn_type = 'CW' AND t.txn_amount > 2000)
         AS large_withdrawal_count,
       (SELECT COUNT(*) FROM spikes s
         WHERE s.acid = a.acid AND s.security_status <> 'Normal') AS spike_flag_count,
       COALESCE(act.n, 0) > 2 AS high_frequency
FROM account a LEFT JOIN act ON act.acid = a.acid
"""

BRANCH_SCORECARD_SQL = f"""
WITH {CLEAN_VIEWS}, days AS ({_DAILY}),
perf AS (
  SELECT b.brid, b.branch_name, b.rid,
         (SELECT COUNT(*) FROM account a WHERE a.brid = b.brid) AS total_accounts,
         (SELECT COUNT(*) FROM account a WHERE a.brid = b.brid AND a.status = 'O')
           AS active_accounts,
         (SELECT COUNT(*) FROM ledger t WHERE t.brid = b.brid) AS total_txn_count,
         (SELECT SUM(t.txn_amount) FROM ledger t WHERE t.brid = b.brid) AS total_txn_volume
  FROM branch b)
SELECT p.brid, p.branch_name, r.region_name, p.total_accounts, p.active_accounts,
       p.total_txn_count, p.total_txn_volume,
       CAST(RANK() OVER (ORDER BY p.total_txn_volume DESC NULLS LAST) AS INTEGER)
         AS performance_rank,
       (SELECT COUNT(*) FROM days d WHERE d.brid = p.brid AND d.daily_total * d.d > 2 * d.s)
         AS spike_days
FROM perf p LEFT JOIN bank_region r ON r.rid = p.rid
"""

CHEQUE_ANOMALIES_SQL = f"""
WITH {CLEAN_VIEWS}
SELECT tno, acid, brid, txn_type, dot, chq_no, chq_date, txn_amount, 'missing_cheque' AS anomaly
FROM ledger WHERE txn_type = 'COD' AND (chq_no IS NULL OR chq_date IS NULL)
UNION ALL
SELECT tno, acid, brid, txn_type, dot, chq_no, chq_date, txn_amount, 'unexpected_cheque'
FROM ledger WHERE txn_type <> 'COD' AND (chq_no IS NOT NULL OR chq_date IS NOT NULL)
UNION ALL
SELECT tno, acid, brid, txn_type, dot, chq_no, chq_date, txn_amount, 'post_dated_cheque'
FROM ledger WHERE txn_type = 'COD' AND chq_date > dot
"""

TXN_BEFORE_OPENING_SQL = f"""
WITH {CLEAN_VIEWS}
SELECT t.tno, t.acid, t.brid, t.dot, a.doo, t.txn_type, t.txn_amount,
       datediff('day', CAST(t.dot AS DATE), CAST(a.doo AS DATE)) AS days_before_opening
FROM ledger t JOIN account a ON a.acid = t.acid
WHERE t.dot < a.doo
"""

REVIEW_BACKLOG_SQL = f"""
WITH {CLEAN_VIEWS},
newest AS (SELECT MAX(reviewed_at) AS as_of FROM fraud_review),
pending AS (
  SELECT r.tno, r.analyst_id, r.reviewed_at,
         date_diff('day', CAST(r.reviewed_at AS DATE), CAST(newest.as_of AS DATE)) AS age_days
  FROM fraud_review r, newest
  WHERE r.is_fraud IS NULL),
banded AS (
  SELECT o.*, (SELECT t.txn_amount FROM ledger t WHERE t.tno = o.tno) AS txn_amount,
         CASE WHEN age_days IS NULL THEN NULL
              WHEN age_days <= 7 THEN '0-7' WHEN age_days <= 30 THEN '8-30'
              WHEN age_days <= 90 THEN '31-90' ELSE '91+' END AS age_band
  FROM pending o),
per AS (
  SELECT analyst_id, age_band, COUNT(*) AS open_reviews, SUM(txn_amount) AS open_amount,
         MIN(reviewed_at) AS oldest_reviewed_at, MAX(age_days) AS max_age_days
  FROM banded GROUP BY analyst_id, age_band)
SELECT p.analyst_id, s.user_name AS analyst_name, p.age_band, p.open_reviews, p.open_amount,
       p.oldest_reviewed_at, p.max_age_days
FROM per p LEFT JOIN staff s ON s.user_id = p.analyst_id
"""

DORMANT_REACTIVATIONS_SQL = f"""
WITH {CLEAN_VIEWS},
l AS (SELECT * FROM ledger WHERE acid IS NOT NULL AND dot IS NOT NULL),
p AS (
  SELECT l.tno, (SELECT MAX(e.dot) FROM l e WHERE e.acid = l.acid AND e.dot < l.dot) AS previous_dot
  FROM l)
SELECT l.tno, l.acid, l.brid, l.dot, l.txn_type, l.txn_amount, p.previous_dot,
       date_diff('day', CAST(p.previous_dot AS DATE), CAST(l.dot AS DATE)) AS idle_days
FROM l JOIN p ON p.tno = l.tno
WHERE date_diff('day', CAST(p.previous_dot AS DATE), CAST(l.dot AS DATE)) >= 365
"""
