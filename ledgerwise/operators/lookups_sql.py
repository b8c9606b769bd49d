"""Reference SQL (DuckDB dialect) for the lookups, used to test them.

The parameters are those of the lookup jobs: the settlement account
299999000017, branch 'B00', address pattern '%Nagar%', and the range from
2024-01-01 to 2024-12-31 (both midnight).
"""

from .reports_sql import CLEAN_VIEWS, SIGNED

TXN_LEDGER_SQL = f"WITH {CLEAN_VIEWS} SELECT * FROM ledger"

ACCOUNT_HISTORY_SINCE_SQL = f"""
WITH {CLEAN_VIEWS}
SELECT * FROM ledger
WHERE acid = 299999000017 AND dot > TIMESTAMP '2025-01-01 00:00:00'
"""

ACCOUNT_HISTORY_BETWEEN_SQL = f"""
WITH {CLEAN_VIEWS}
SELECT * FROM ledger
WHERE acid = 299999000017 AND dot BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-12-31'
"""

CUSTOMER_NAMES_AT_BRANCH_SQL = f"""
WITH {CLEAN_VIEWS}
SELECT DISTINCT a.name FROM account a JOIN ledger t ON t.acid = a.acid WHERE t.brid = 'B00'
"""

ACCOUNTS_USED_AT_BRANCH_SQL = f"""
WITH {CLEAN_VIEWS}
SELECT acid, name FROM account WHERE acid IN (SELECT acid FROM ledger WHERE brid = 'B00')
"""

ACCOUNTS_BY_ADDRESS_SQL = """
SELECT acid, name FROM bank_account WHERE address ILIKE '%Nagar%'
"""

ACCOUNT_BALANCE_SQL = """
SELECT acid, name, cbalance FROM bank_account WHERE acid = 299999000017
"""

ACCOUNT_STATEMENT_SQL = f"""
WITH {CLEAN_VIEWS},
run AS (
  SELECT tno, dot, txn_type, txn_amount,
         SUM({SIGNED}) OVER (ORDER BY dot RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS running_balance
  FROM ledger WHERE acid = 299999000017)
SELECT * FROM run WHERE dot BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-12-31'
"""
