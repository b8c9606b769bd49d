"""Adding batches of new rows to a bank, written as a new snapshot.

A batch may hold its values as text and leave out columns, which become NULL. Rows that
break a rule of the data-quality checks are refused and written, with the rules they break,
next to the new table. Stored rows are kept whatever rules they break, and stay where they are:
the new snapshot points at the files of the old one and adds a file with the new rows. Results
depend only on the stored bank and the batch, and a finished snapshot is never written again, so a
rerun after a stop adds no row twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators.posting import assign_ids
from ..operators.quality import domain_rules, not_null_rules, orphan_flags, width_rules
from ..sources.bank import Bank, load_bank, normalize_codes, table_locations, table_path, unique_tables
from ..sources.snapshot import is_committed, write_snapshot


def refused_name(table: str) -> str:
    """The snapshot's table of rows that were not added to ``table``."""
    return f"{table}_refused"


def added_name(table: str) -> str:
    """The snapshot's table of rows that were added to ``table``."""
    return f"{table}_added"


def _write_added(spark: SparkSession, path: str, table: str, added: DataFrame, refused: DataFrame, out_path: str) -> str:
    """A snapshot of the bank under ``path`` whose ``table`` also has the added rows."""
    tables = {added_name(table): added, refused_name(table): refused}
    kept = {name: places for name, places in table_locations(spark, path).items() if name not in tables}
    kept[table] = kept[table] + [table_path(out_path, added_name(table))]
    return write_snapshot(spark, tables, out_path, kept, unique=unique_tables(spark, path))


def _typed(batch: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The batch in the table's columns and types; ``unreadable`` lists columns whose text is no value."""
    fields = S.SCHEMAS[table].fields
    given = [f for f in fields if f.name in batch.columns]
    unreadable = [F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f"type:{f.name}")) for f in given]
    values = [F.col(f.name).try_cast(f.dataType).alias(f.name) if f in given else F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    return normalize_codes(batch.select(*values, *keep, F.array_compact(F.array(*unreadable)).alias("unreadable")), table)


def _judged(bank: Bank, table: str, rows: DataFrame, more: list[tuple[str, str, Column]]) -> DataFrame:
    """Typed batch rows with ``rules``, the rules they break."""
    orphans = [("orphan", col, F.col(f"_orphan_{col}")) for child, col, _, _ in S.FOREIGN_KEYS if child == table]
    checks = more + orphans + not_null_rules(table) + domain_rules(table) + width_rules(table)
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(f"{rule}:{c}")) for rule, c, cond in checks]))
    return orphan_flags(bank, table, rows).withColumn("rules", F.concat("unreadable", broken))


def append_rows(spark: SparkSession, path: str, table: str, batch: DataFrame, out_path: str) -> str:
    """Write a snapshot whose ``table`` (any master table but the ledger) also holds the batch's good rows.

    ``path`` is the stored bank. Rows whose key is stored already are refused. Exact copies within the batch
    count once; different rows that share a new key are all refused.
    """
    if is_committed(spark, out_path):
        return out_path
    bank = load_bank(spark, path)
    columns, key = S.SCHEMAS[table].names, S.PRIMARY_KEYS[table]
    rows = _typed(batch, table).dropDuplicates()
    repeated = rows.groupBy(key).count().where("count > 1").select(key, F.lit(True).alias("_repeated"))
    stored = normalize_codes(bank.tables()[table].select(key), table)
    known = stored.join(rows.select(key), key, "left_semi").distinct().withColumn("_stored", F.lit(True))
    keyed = rows.join(repeated, key, "left").join(known, key, "left")
    checks = [
        ("null_key", key, F.col(key).isNull()),
        ("stored_key", key, F.col("_stored").isNotNull()),
        ("duplicate_key", key, F.col("_repeated").isNotNull()),
    ]
    judged = _judged(bank, table, keyed, checks).select(*columns, "rules").checkpoint()
    return _write_added(spark, path, table, judged.where(F.size("rules") == 0).drop("rules"), judged.where(F.size("rules") > 0), out_path)


def append_txns(spark: SparkSession, path: str, batch: DataFrame, order: str, out_path: str) -> str:
    """Write a snapshot whose ledger also holds the batch's good transactions.

    They are numbered on from the largest ``tno`` of the ledger under ``path``, in the order of the batch's
    column ``order``, which is unique. Equal rows are separate transactions.
    """
    if is_committed(spark, out_path):
        return out_path
    bank = load_bank(spark, path)
    columns = S.SCHEMAS[S.TXN].names
    rows = _typed(batch.drop("tno").withColumn("_order", F.col(order)), S.TXN, ("_order",))
    judged = _judged(bank, S.TXN, rows, []).select(*columns, "_order", "rules").checkpoint()
    last = bank.txn.agg(F.max("tno")).first()[0] or 0
    good = assign_ids(judged.where(F.size("rules") == 0), "_order").withColumn("tno", F.lit(last) + F.col("k"))
    refused = judged.where(F.size("rules") > 0).drop("tno").withColumnRenamed("_order", "batch_row")
    return _write_added(spark, path, S.TXN, good.select(columns), refused, out_path)
