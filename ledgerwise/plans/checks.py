"""Writing a bank's rule violations next to its tables."""

from __future__ import annotations

from pyspark.sql import Observation, SparkSession

from ..operators.quality import data_quality_violations
from ..sources.bank import load_bank, table_locations, table_path, unique_tables
from ..sources.snapshot import write_snapshot, write_table

VIOLATIONS = "violations"
COUNTS = "violation_counts"


def write_violations(spark: SparkSession, path: str, out_path: str) -> str:
    """Write a snapshot of the bank under ``path`` with its violations and their counts by table and rule.

    The bank's tables are not copied: the snapshot points at their files. The counts come from the pass
    that writes the violations.
    """
    observed: dict[str, Observation] = {}
    write_table(data_quality_violations(load_bank(spark, path), observed), table_path(out_path, VIOLATIONS))
    rows = [(table, rule, n or 0) for table, seen in observed.items() for rule, n in seen.get.items()]
    counts = spark.createDataFrame(rows, "table_name string, rule string, n long")
    references = table_locations(spark, path) | {VIOLATIONS: [table_path(out_path, VIOLATIONS)]}
    return write_snapshot(spark, {COUNTS: counts}, out_path, references, unique=unique_tables(spark, path))
