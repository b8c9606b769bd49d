"""Data-quality checks: the declared constraints as violation reports.

Parquet tables cannot enforce keys, references, NOT NULL, code lists or
widths, so each rule becomes a query that returns its violations as
``(table_name, rule, column_name, row_key)``. The rules come from
``ledgerwise.schema``. Each check scans each table once, and
``data_quality_violations`` applies all rules of a table in one pass: one
shuffle by key finds repeated rows and repeated keys, and the failed rules of
every remaining row are exploded into rows. Spark counts the rows and the
violations by rule on the way (``Observation``), so a summary costs no pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.codes import norm_code
from ..sources.bank import Bank, normalize_codes

OUT = ("table_name", "rule", "column_name", "row_key")


def _empty_union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_text(table: str) -> Column:
    """A row's primary key as text (codes normalized)."""
    return F.col(S.PRIMARY_KEYS[table]).cast("string")


def distinct_rows(bank: Bank, table: str) -> DataFrame:
    """A table's rows with codes normalized and exact repeated rows once."""
    df = bank.tables()[table]
    if table == S.TXN:
        # Ledger rows sharing a tno are exact copies.
        return normalize_codes(df, table).dropDuplicates(["tno"])
    return normalize_codes(df.dropDuplicates(), table)


def _violations(df: DataFrame, table: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Explode per-row failed (rule, column) pairs of one scan into rows."""
    failed = F.filter(
        F.array(
            *[
                F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name")))
                for rule, c, cond in rules
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(_key_text(table).alias("row_key"), F.explode(failed).alias("v"))
        .select(
            F.lit(table).alias("table_name"),
            F.col("v.rule").alias("rule"),
            F.col("v.column_name").alias("column_name"),
            "row_key",
        )
    )


def check_primary_keys(bank: Bank) -> DataFrame:
    """Key values held by more than one delivered row, and rows with a NULL key."""
    frames = []
    for table, key in S.PRIMARY_KEYS.items():
        df = bank.tables()[table]
        k = norm_code(key) if key in S.CODE_COLUMNS.get(table, ()) else F.col(key)
        keyed = df.select(k.alias("k"))
        dup = (
            keyed.where(F.col("k").isNotNull())
            .groupBy("k")
            .count()
            .where(F.col("count") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit("duplicate_key").alias("rule"),
                F.lit(key).alias("column_name"),
                F.col("k").cast("string").alias("row_key"),
            )
        )
        nul = keyed.where(F.col("k").isNull()).select(
            F.lit(table).alias("table_name"),
            F.lit("null_key").alias("rule"),
            F.lit(key).alias("column_name"),
            F.lit(None).cast("string").alias("row_key"),
        )
        frames += [dup, nul]
    return _empty_union(frames)


def orphan_flags(bank: Bank, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` of a child table with one boolean column ``_orphan_<col>`` per reference."""
    out = rows
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        if child != table:
            continue
        keys = normalize_codes(bank.tables()[parent].select(pcol), parent)
        pk = keys.select(F.col(pcol).alias(col), F.lit(True).alias(f"_has_{col}")).where(F.col(col).isNotNull()).distinct()
        out = out.join(pk, col, "left").withColumn(
            f"_orphan_{col}", F.col(col).isNotNull() & F.col(f"_has_{col}").isNull()
        ).drop(f"_has_{col}")
    return out


def check_foreign_keys(bank: Bank) -> DataFrame:
    """Rows whose non-NULL reference matches no parent row."""
    frames = []
    for table in dict.fromkeys(c for c, *_ in S.FOREIGN_KEYS):
        rows = orphan_flags(bank, table, distinct_rows(bank, table))
        rules = [
            ("orphan", col, F.col(f"_orphan_{col}"))
            for child, col, _, _ in S.FOREIGN_KEYS
            if child == table
        ]
        frames.append(_violations(rows, table, rules))
    return _empty_union(frames)


def not_null_rules(table: str) -> list[tuple[str, str, Column]]:
    return [("not_null", c, F.col(c).isNull()) for c in S.NOT_NULL.get(table, ())]


def domain_rules(table: str) -> list[tuple[str, str, Column]]:
    return [
        ("domain", c, F.col(c).isNotNull() & ~F.col(c).isin(*allowed))
        for c, allowed in S.DOMAINS.get(table, {}).items()
    ]


def width_rules(table: str) -> list[tuple[str, str, Column]]:
    # Codes are already trimmed by distinct_rows; other strings are as stored.
    return [
        ("width", c, F.col(c).isNotNull() & (F.char_length(F.col(c)) > F.lit(w)))
        for c, w in S.WIDTHS.get(table, {}).items()
    ]


def _row_checks(bank: Bank, rules_for) -> DataFrame:
    frames = []
    for table in S.MASTER_TABLES:
        rules = rules_for(table)
        if rules:
            frames.append(_violations(distinct_rows(bank, table), table, rules))
    return _empty_union(frames)


def check_not_null(bank: Bank) -> DataFrame:
    """Required non-key columns that are NULL, one row per NULL value."""
    return _row_checks(bank, not_null_rules)


def check_domains(bank: Bank) -> DataFrame:
    """Codes outside their lists (designation, status, transaction type)."""
    return _row_checks(bank, domain_rules)


def check_types(bank: Bank) -> DataFrame:
    """Strings longer than their declared width, in characters."""
    return _row_checks(bank, width_rules)


def _delivered_rows(bank: Bank, table: str) -> DataFrame:
    """A table's distinct rows with codes normalized, after one shuffle by key.

    ``_copies`` counts a row's deliveries, ``_same_key`` those of its key, and ``_first`` marks one row per key.
    """
    df, key = bank.tables()[table], S.PRIMARY_KEYS[table]
    if table == S.TXN:
        # Ledger rows sharing a tno are exact copies, so tno alone tells them apart.
        values = F.struct(*df.columns)
        rows = df.groupBy(F.col(key).alias("_key")).agg(F.any_value(values).alias("_row"), F.count(F.lit(1)).alias("_copies"))
        rows = rows.select("_row.*", "_copies", F.col("_copies").alias("_same_key"), F.lit(True).alias("_first"))
    else:
        k = norm_code(key) if key in S.CODE_COLUMNS.get(table, ()) else F.col(key)
        rows = df.withColumn("_key", k).repartition("_key").groupBy("_key", *df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        same = Window.partitionBy("_key")
        rows = rows.withColumns(
            {"_same_key": F.sum("_copies").over(same), "_first": F.row_number().over(same.orderBy("_copies")) == 1}
        ).drop("_key")
    codes = set(S.CODE_COLUMNS.get(table, ()))
    return rows.withColumns({c: norm_code(c) for c in df.columns if c in codes})


def data_quality_violations(bank: Bank, observed: dict[str, Observation] | None = None) -> DataFrame:
    """All key, reference, required-value, code-list and width violations, from one pass over each table.

    ``observed`` is given an observation per table: after the first action on the result it holds the table's
    ``rows`` (distinct ones) and its violations under the name of each rule.
    """
    frames = []
    for table, key in S.PRIMARY_KEYS.items():
        rows = orphan_flags(bank, table, _delivered_rows(bank, table))
        orphans = [("orphan", col, F.col(f"_orphan_{col}")) for child, col, _, _ in S.FOREIGN_KEYS if child == table]
        repeated = [("duplicate_key", key, F.col(key).isNotNull() & F.col("_first") & (F.col("_same_key") > 1))]
        rules = repeated + orphans + not_null_rules(table) + domain_rules(table) + width_rules(table)
        broken = lambda rule, c: F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"))
        failed = F.array_compact(F.array(*[F.when(cond, broken(rule, c)) for rule, c, cond in rules]))
        # Every delivered row without a key counts.
        keyless = F.when(F.col(key).isNull(), F.array_repeat(broken("null_key", key), F.col("_copies").cast("int"))).otherwise(F.array())
        judged = rows.select(_key_text(table).alias("row_key"), F.concat(failed, keyless).alias("failed"))
        if observed is not None:
            observed[table] = Observation()
            names = dict.fromkeys(["null_key", *(rule for rule, _, _ in rules)])
            count = lambda rule: F.sum(F.size(F.filter("failed", lambda v: v["rule"] == rule)))
            judged = judged.observe(observed[table], F.count(F.lit(1)).alias("rows"), *[count(r).alias(r) for r in names])
        frames.append(judged.select("row_key", F.inline("failed")).select(F.lit(table).alias("table_name"), "rule", "column_name", "row_key"))
    return _empty_union(frames)
