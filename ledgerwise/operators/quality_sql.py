"""Reference SQL (DuckDB dialect) for the data-quality checks, used to test them.

Written out rule by rule, one SELECT per (table, column, rule), so each
statement reads as the list of constraints it enforces.
"""


def _key(table: str) -> str:
    return {
        "bank_product": "upper(trim(pid))",
        "bank_region": "CAST(rid AS VARCHAR)",
        "bank_branch": "upper(trim(brid))",
        "bank_staff": "CAST(user_id AS VARCHAR)",
        "bank_account": "CAST(acid AS VARCHAR)",
        "bank_txn": "CAST(tno AS VARCHAR)",
    }[table]


def _pk(table: str, column: str, expr: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'duplicate_key' AS rule, '{column}' AS column_name,
       CAST(k AS VARCHAR) AS row_key
FROM (SELECT {expr} AS k FROM {table}) WHERE k IS NOT NULL GROUP BY k HAVING COUNT(*) > 1
UNION ALL
SELECT '{table}', 'null_key', '{column}', CAST(NULL AS VARCHAR) FROM {table} WHERE {column} IS NULL
"""


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    [
        _pk("bank_product", "pid", "upper(trim(pid))"),
        _pk("bank_region", "rid", "rid"),
        _pk("bank_branch", "brid", "upper(trim(brid))"),
        _pk("bank_staff", "user_id", "user_id"),
        _pk("bank_account", "acid", "acid"),
        _pk("bank_txn", "tno", "tno"),
    ]
)


def _fk(table: str, column: str, child: str, parent_table: str, parent: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'orphan' AS rule, '{column}' AS column_name,
       {_key(table)} AS row_key
FROM (SELECT DISTINCT * FROM {table})
WHERE {child} IS NOT NULL
  AND {child} NOT IN (SELECT {parent} FROM {parent_table} WHERE {parent} IS NOT NULL)
"""


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    [
        _fk("bank_branch", "rid", "rid", "bank_region", "rid"),
        _fk("bank_account", "brid", "upper(trim(brid))", "bank_branch", "upper(trim(brid))"),
        _fk("bank_account", "pid", "upper(trim(pid))", "bank_product", "upper(trim(pid))"),
        _fk("bank_txn", "acid", "acid", "bank_account", "acid"),
        _fk("bank_txn", "brid", "upper(trim(brid))", "bank_branch", "upper(trim(brid))"),
        _fk("bank_txn", "user_id", "user_id", "bank_staff", "user_id"),
    ]
)


def _row_rule(table: str, rule: str, column: str, cond: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name,
       {_key(table)} AS row_key
FROM (SELECT DISTINCT * FROM {table}) WHERE {cond}
"""


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    _row_rule(t, "not_null", c, f"{c} IS NULL")
    for t, c in [
        ("bank_product", "product_name"),
        ("bank_region", "region_name"),
        ("bank_branch", "branch_name"),
        ("bank_branch", "branch_address"),
        ("bank_staff", "user_name"),
        ("bank_staff", "designation"),
        ("bank_account", "name"),
        ("bank_account", "address"),
        ("bank_account", "brid"),
        ("bank_account", "pid"),
        ("bank_account", "doo"),
        ("bank_account", "status"),
        ("bank_txn", "dot"),
        ("bank_txn", "acid"),
        ("bank_txn", "brid"),
        ("bank_txn", "txn_type"),
        ("bank_txn", "txn_amount"),
        ("bank_txn", "user_id"),
    ]
)

CHECK_DOMAINS_SQL = " UNION ALL ".join(
    [
        _row_rule(
            "bank_staff",
            "domain",
            "designation",
            "designation IS NOT NULL AND upper(trim(designation)) NOT IN ('M', 'T', 'C', 'O')",
        ),
        _row_rule(
            "bank_account",
            "domain",
            "status",
            "status IS NOT NULL AND upper(trim(status)) NOT IN ('O', 'I', 'C')",
        ),
        _row_rule(
            "bank_txn",
            "domain",
            "txn_type",
            "txn_type IS NOT NULL AND upper(trim(txn_type)) NOT IN ('CW', 'CD', 'COD')",
        ),
    ]
)

_CODES = {"pid", "brid", "designation", "status", "txn_type"}

CHECK_TYPES_SQL = " UNION ALL ".join(
    _row_rule(
        t,
        "width",
        c,
        f"{c} IS NOT NULL AND length({'trim(' + c + ')' if c in _CODES else c}) > {w}",
    )
    for t, c, w in [
        ("bank_product", "pid", 2),
        ("bank_product", "product_name", 25),
        ("bank_region", "region_name", 6),
        ("bank_branch", "brid", 3),
        ("bank_branch", "branch_name", 30),
        ("bank_branch", "branch_address", 50),
        ("bank_staff", "user_name", 30),
        ("bank_staff", "designation", 1),
        ("bank_account", "name", 40),
        ("bank_account", "address", 50),
        ("bank_account", "brid", 3),
        ("bank_account", "pid", 2),
        ("bank_account", "status", 1),
        ("bank_txn", "brid", 3),
        ("bank_txn", "txn_type", 3),
    ]
)

DATA_QUALITY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({q})"
    for q in [
        CHECK_PRIMARY_KEYS_SQL,
        CHECK_FOREIGN_KEYS_SQL,
        CHECK_NOT_NULL_SQL,
        CHECK_DOMAINS_SQL,
        CHECK_TYPES_SQL,
    ]
)
