"""Reference SQL (DuckDB dialect) for posting and adjustments, used to test them.

The posting time is the jobs' default, 2026-01-01 00:00:00. The guarded
adjustments are stated as a recursive walk over each account's adjustments
in ``seq`` order, the serial definition itself. Guarded transfers couple
accounts across requests, so they are tested against a serial model in the
tests instead.
"""

_REQUESTS = """
req AS (SELECT DISTINCT request_id, requested_at, from_acid, to_acid, amount, user_id,
               upper(trim(brid)) AS brid
        FROM transfer_request),
judged AS (
  SELECT *, CASE
      WHEN amount IS NULL THEN 'null_amount'
      WHEN from_acid NOT IN (SELECT acid FROM bank_account) THEN 'unknown_from_account'
      WHEN to_acid NOT IN (SELECT acid FROM bank_account) THEN 'unknown_to_account'
      WHEN user_id NOT IN (SELECT user_id FROM bank_staff) THEN 'unknown_staff'
      WHEN brid NOT IN (SELECT upper(trim(brid)) FROM bank_branch) THEN 'unknown_branch'
    END AS reason
  FROM req)
"""

REJECTED_TRANSFERS_SQL = f"""
WITH {_REQUESTS}
SELECT request_id, from_acid, to_acid, amount, reason FROM judged WHERE reason IS NOT NULL
"""

POST_TRANSFERS_SQL = f"""
WITH {_REQUESTS},
moves AS (SELECT from_acid AS acid, -amount AS d FROM judged WHERE reason IS NULL
          UNION ALL
          SELECT to_acid, amount FROM judged WHERE reason IS NULL)
SELECT a.acid,
       CAST(a.cbalance + COALESCE((SELECT SUM(d) FROM moves m WHERE m.acid = a.acid), 0)
            AS DECIMAL(12, 2)) AS cbalance,
       a.ubalance
FROM bank_account a
"""

POST_TRANSFERS_LEDGER_SQL = f"""
WITH {_REQUESTS},
ok AS (SELECT *, ROW_NUMBER() OVER (ORDER BY request_id) AS k FROM judged WHERE reason IS NULL),
m AS (SELECT MAX(tno) AS m FROM bank_txn)
SELECT m.m + 2 * k - 1 AS tno, TIMESTAMP '2026-01-01 00:00:00' AS dot, from_acid AS acid, brid,
       'CW' AS txn_type, CAST(NULL AS BIGINT) AS chq_no, CAST(NULL AS TIMESTAMP) AS chq_date,
       amount AS txn_amount, user_id
FROM ok, m
UNION ALL
SELECT m.m + 2 * k, TIMESTAMP '2026-01-01 00:00:00', to_acid, brid, 'CD', NULL, NULL,
       amount, user_id
FROM ok, m
"""

NEGATIVE_BALANCE_VIOLATIONS_SQL = f"""
WITH after AS ({POST_TRANSFERS_SQL})
SELECT b.acid, b.cbalance AS old_cbalance, after.cbalance AS new_cbalance,
       '45000' AS sqlstate,
       'Insufficient Funds: Transaction denied to prevent negative balance.' AS message
FROM bank_account b JOIN after ON after.acid = b.acid
WHERE b.cbalance IS DISTINCT FROM after.cbalance AND after.cbalance < 0
"""

ADJUST_BALANCES_SQL = """
SELECT a.acid,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM balance_adjustment x
                              WHERE x.acid = a.acid AND x.delta IS NULL) THEN NULL
                 ELSE a.cbalance + COALESCE((SELECT SUM(delta) FROM balance_adjustment x
                                             WHERE x.acid = a.acid), 0)
            END AS DECIMAL(12, 2)) AS cbalance
FROM bank_account a
"""

_WALK = """
adj AS (SELECT acid, seq, delta, ROW_NUMBER() OVER (PARTITION BY acid ORDER BY seq) AS k
        FROM balance_adjustment WHERE acid IN (SELECT acid FROM bank_account)),
walk(acid, k, bal, seq, applied) AS (
  SELECT acid, CAST(0 AS BIGINT), CAST(cbalance AS DECIMAL(38, 2)), CAST(NULL AS BIGINT),
         CAST(NULL AS BOOLEAN)
  FROM bank_account
  UNION ALL
  SELECT w.acid, w.k + 1,
         CASE WHEN w.bal + a.delta IS NULL OR w.bal + a.delta >= 0 THEN w.bal + a.delta
              ELSE w.bal END,
         a.seq,
         (w.bal + a.delta IS NULL OR w.bal + a.delta >= 0)
  FROM walk w JOIN adj a ON a.acid = w.acid AND a.k = w.k + 1)
"""

ADJUST_BALANCES_GUARDED_SQL = f"""
WITH RECURSIVE {_WALK}
SELECT acid, CAST(bal AS DECIMAL(12, 2)) AS cbalance
FROM (SELECT acid, bal, ROW_NUMBER() OVER (PARTITION BY acid ORDER BY k DESC) AS r FROM walk)
WHERE r = 1
"""

REJECTED_ADJUSTMENTS_SQL = f"""
WITH RECURSIVE {_WALK}
SELECT x.seq, x.acid, x.delta, 'insufficient_funds' AS reason
FROM walk w JOIN balance_adjustment x ON x.seq = w.seq
WHERE NOT w.applied
UNION ALL
SELECT seq, acid, delta, 'unknown_account' FROM balance_adjustment
WHERE acid NOT IN (SELECT acid FROM bank_account)
"""
