"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", Decimal(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("s", v)


def _key(row):
    return tuple("" if x is None else repr(x[1]) if x[0] != "f" else f"{x[1]:.6g}" for x in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "f" or b[0] == "f":
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return a[1] == b[1]


def rows_of(spark_rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in spark_rows]


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    """Equal as multisets; decimals compared exactly, doubles within a tolerance."""
    a = sorted(rows_of(actual), key=_key)
    e = sorted(rows_of(expected), key=_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        assert len(ra) == len(re), f"{label}: row width {len(ra)} vs {len(re)}"
        for ca, ce in zip(ra, re):
            assert _same(ca, ce), f"{label}: row {i} differs: {ra} != {re}"


def scanned_rows(df) -> int:
    """Rows that the file scans of a query return when it runs."""
    df._jdf.queryExecution().executedPlan().executeCollect()
    node, rows = df._jdf.queryExecution().executedPlan(), 0
    todo = [node.executedPlan() if node.nodeName() == "AdaptiveSparkPlan" else node]
    while todo:
        node = todo.pop()
        if node.nodeName().startswith("Scan"):
            rows += node.metrics().apply("numOutputRows").value()
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return rows
