"""Writing snapshots, tables and clustered copies.

Parquet has no multi-table commit, so a snapshot is a new folder. Its
tables are written first, each with ``overwrite`` (a rerun after a stop
rewrites exactly the same rows), and a small manifest is written last; a
snapshot without a manifest is incomplete and is never read as the bank.
Nothing is written over an input.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S
from .bank import Bank, read_table, table_path
from .files import exists

MANIFEST = "_manifest"
# Per row group: one in a hundred absent accounts is looked for in vain at about 800,000 accounts.
BLOOM_BYTES = 1 << 20


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder.

    The folder is ``spark.checkpoint.dir`` (the cluster's shared storage);
    each call gets a new unique name, so runs never overwrite each other.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage for job outputs"
        )
    return os.path.join(root, "ledgerwise", f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    sort_by: tuple[str, ...] = (),
) -> None:
    """Write one table as Parquet, replacing an earlier attempt at the same path.

    With ``sort_by``, rows are range-partitioned and sorted on those columns,
    so each file covers one key range and its statistics let lookups skip it.
    Files that are not sorted by account carry a Bloom filter of their accounts
    instead, so account lookups skip the row groups that lack the account.
    """
    if sort_by:
        df = df.repartitionByRange(*sort_by).sortWithinPartitions(*partition_by, *sort_by)
    w = df.write.mode("overwrite")
    if "acid" in df.columns and "acid" not in sort_by[:1]:
        w = w.option("parquet.bloom.filter.enabled#acid", "true").option("parquet.bloom.filter.max.bytes", BLOOM_BYTES)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a snapshot folder carries its manifest (all tables written)."""
    return exists(spark, os.path.join(path, MANIFEST, "_SUCCESS"))


def write_snapshot(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    path: str,
    references: Mapping[str, Sequence[str]] | None = None,
    unique: Iterable[str] = (),
    sort_by: Mapping[str, tuple[str, ...]] | None = None,
) -> str:
    """Write several tables as one snapshot: tables first, manifest last.

    ``references`` adds locations of existing, unchanged files to a table of
    the snapshot (e.g. the input ledger, to which a posting only appends new
    legs), so an append never copies what it appends to. A table is the
    union of all its locations. Tables named in ``unique`` are marked as
    holding each key once; ``sort_by`` clusters a table's files on columns.
    """
    unique = set(unique)
    sort_by = sort_by or {}
    rows = []
    for name, df in tables.items():
        write_table(df, table_path(path, name), sort_by=sort_by.get(name, ()))
        rows.append((name, table_path(path, name), name in unique))
    for name, locations in (references or {}).items():
        rows += [(name, loc, name in unique) for loc in locations]
    manifest = spark.createDataFrame(rows, "table_name string, location string, unique boolean")
    manifest.coalesce(1).write.mode("overwrite").json(os.path.join(path, MANIFEST))
    return path


def save_bank(spark: SparkSession, bank: Bank, path: str) -> str:
    """Write all tables of a bank as one snapshot folder under ``path``."""
    return write_snapshot(spark, bank.tables(), path)
