"""Snapshot ingest: clean the delivered tables and write one consistent snapshot.

Steps, per master table: scan with the declared schema, trim and upper-case
the codes, drop exact repeated rows, then judge every remaining row against
all data-quality rules (key, reference, required value, code list, width)
on the de-duplicated tables. Rows breaking a rule go to the quarantine with
the list of rules they break; the rest form the new snapshot. References
are judged against the de-duplicated parent tables, so quarantining a parent
row does not cascade to its children. The output is deterministic, so a
rerun after a stop rewrites the same snapshot.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.skew import task_count
from ..operators.quality import domain_rules, not_null_rules, orphan_flags, width_rules
from ..sources.bank import Bank, normalize_codes, table_path
from ..sources.snapshot import write_snapshot, write_table


def judged_rows(bank: Bank, table: str) -> DataFrame:
    """De-duplicated, normalized rows of a table with ``rules``, the rules they break."""
    raw = bank.tables()[table]
    cols = raw.columns
    key = S.PRIMARY_KEYS[table]
    # Copies and rows of one key meet in the same task, so one shuffle serves both checks.
    rows = normalize_codes(raw, table).repartition(task_count(raw), key).dropDuplicates()
    rows = rows.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(key)))
    rows = orphan_flags(bank, table, rows)
    checks = [
        ("null_key", key, F.col(key).isNull()),
        ("duplicate_key", key, F.col(key).isNotNull() & (F.col("_key_rows") > 1)),
    ]
    checks += [
        ("orphan", col, F.col(f"_orphan_{col}"))
        for child, col, _, _ in S.FOREIGN_KEYS
        if child == table
    ]
    checks += not_null_rules(table) + domain_rules(table) + width_rules(table)
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(f"{rule}:{c}")) for rule, c, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return rows.select(*cols, broken.alias("rules"))


def bank_snapshot_ingest(spark: SparkSession, bank: Bank, out_path: str) -> DataFrame:
    """Write ``snapshot/`` and ``quarantine/`` under ``out_path``; return per-table counts."""
    snap = os.path.join(out_path, "snapshot")
    quarantine = os.path.join(out_path, "quarantine")
    clean: dict[str, DataFrame] = {}
    for table in S.MASTER_TABLES:
        # Judged once and materialised: both the quarantine and the clean
        # table are read from the same rows.
        judged = judged_rows(bank, table).checkpoint()
        write_table(judged.where(F.size("rules") > 0), table_path(quarantine, table))
        clean[table] = judged.where(F.size("rules") == 0).drop("rules")
    # The clean ledger holds each tno once and is clustered by account and
    # time, so analyses over the snapshot skip de-duplication and lookups
    # skip files.
    write_snapshot(spark, clean, snap, unique=[S.TXN], sort_by={S.TXN: ("acid", "dot")})

    counts = []
    for table in S.MASTER_TABLES:
        read = bank.tables()[table].agg(F.count(F.lit(1)).alias("rows_read"))
        written = spark.read.schema(S.SCHEMAS[table]).parquet(table_path(snap, table)).agg(
            F.count(F.lit(1)).alias("rows_written")
        )
        quarantined = spark.read.parquet(table_path(quarantine, table)).agg(
            F.count(F.lit(1)).alias("rows_quarantined")
        )
        counts.append(
            read.select(
                F.lit(table).alias("table_name"),
                "rows_read",
                written.scalar().alias("rows_written"),
                quarantined.scalar().alias("rows_quarantined"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), counts)
