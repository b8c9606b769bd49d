"""Publishing a stored bank as named catalog views for SQL and dashboard users.

The views belong to the catalog, not to a session, so every session on the same catalog reads them.
Table views select straight from the snapshot's files; nothing is copied. The two branch reports
have a row per branch and are stored, so a dashboard doesn't compute them anew. Publishing again
replaces all views.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators.reports import branch_performance, branch_report
from ..sources.bank import load_bank, table_locations, table_path, unique_tables
from ..sources.snapshot import write_table

# View name -> stored table.
TABLE_VIEWS = {
    "product": S.PRODUCT,
    "region": S.REGION,
    "branch": S.BRANCH,
    "staff": S.STAFF,
    "account": S.ACCOUNT,
    "txn": S.TXN,
}
REPORT_VIEWS = {"branch_performance": branch_performance, "branch_report": branch_report}


def _files(locations: list[str]) -> str:
    quoted = (location.replace("`", "``") for location in locations)
    return " UNION ALL ".join(f"SELECT * FROM parquet.`{location}`" for location in quoted)


def table_view_sql(table: str, locations: list[str], unique: bool) -> str:
    """A stored table with codes trimmed and upper-cased and exact copies once."""
    codes, key = S.CODE_COLUMNS.get(table, ()), S.PRIMARY_KEYS[table]
    once = table == S.TXN and not unique
    columns = []
    for f in S.SCHEMAS[table].fields:
        value = f"CAST({f.name} AS {f.dataType.simpleString()})"
        value = f"upper(trim({value}))" if f.name in codes else value
        # Ledger rows with the same number are copies, so any one's values do, and unused columns are never read.
        columns.append(f"{f'any_value({value})' if once and f.name != key else value} AS {f.name}")
    distinct = "" if table == S.TXN else "DISTINCT "
    return f"SELECT {distinct}{', '.join(columns)} FROM ({_files(locations)}){f' GROUP BY {key}' if once else ''}"


def publish_bank_views(spark: SparkSession, path: str, out: str, database: str = "default") -> DataFrame:
    """Create or replace the eight views of the bank under ``path``; return each view's name and row count.

    ``out`` is a new folder for the stored reports.
    """
    bank, where, unique = load_bank(spark, path), table_locations(spark, path), unique_tables(spark, path)
    definitions = {name: table_view_sql(table, where[table], table in unique) for name, table in TABLE_VIEWS.items()}
    for name, report in REPORT_VIEWS.items():
        write_table(report(bank), table_path(out, name))
        definitions[name] = _files([table_path(out, name)])
    for name, query in definitions.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
    counts = [
        spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in definitions
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)
