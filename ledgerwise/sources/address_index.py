"""An index from three-letter pieces of addresses to accounts, for patterns such as ``%nagar%``.

A pattern that starts with a wildcard cannot use sorted files. The index therefore lists, per piece
of three letters, the accounts whose address has it. It is sorted by piece, so a lookup reads only the
row groups of the pattern's pieces. The accounts themselves are stored in parts by number, and only the
parts of the candidates are read and compared with the whole pattern.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE = 3
PARTS = 64
_PIECES, _ACCOUNTS = "pieces", "accounts"


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("acid"), F.lit(parts)).cast("int")


def build_address_index(accounts: DataFrame, path: str, parts: int = PARTS) -> str:
    """Write the index of the accounts (acid, name, address) under the new folder ``path``."""
    kept = accounts.select("acid", "name", "address", _part(parts).alias("part"))
    kept.repartition("part").write.partitionBy("part").parquet(os.path.join(path, _ACCOUNTS))
    low = F.lower("address")
    starts = F.when(F.length(low) >= PIECE, F.sequence(F.lit(1), F.length(low) - PIECE + 1))
    pieces = F.array_distinct(F.transform(starts, lambda i: F.substring(low, i, F.lit(PIECE))))
    listed = kept.select(F.explode(pieces).alias("piece"), "part", "acid")
    listed.repartitionByRange("piece", "acid").sortWithinPartitions("piece", "acid").write.parquet(os.path.join(path, _PIECES))
    return path


def pattern_pieces(pattern: str) -> set[str]:
    """The pieces that every address matching a LIKE pattern has.

    Pieces with other than ASCII characters are left out, because their lower case can depend on the letters around them.
    """
    runs, literal = [""], False
    for c in pattern.lower():
        if literal or c not in "%_\\":
            runs[-1] += c
            literal = False
        elif c == "\\":
            literal = True
        else:
            runs.append("")
    found = {run[i : i + PIECE] for run in runs for i in range(len(run) - PIECE + 1)}
    return {piece for piece in found if piece.isascii()}


def accounts_by_address(spark: SparkSession, path: str, pattern: str = "%Nagar%") -> DataFrame:
    """Accounts whose whole address matches a LIKE pattern, ignoring case; a pattern without pieces reads them all."""
    accounts = spark.read.parquet(os.path.join(path, _ACCOUNTS))
    if pieces := sorted(pattern_pieces(pattern)):
        listed = spark.read.parquet(os.path.join(path, _PIECES)).where(F.col("piece").isin(pieces))
        candidates = listed.groupBy("part", "acid").agg(F.count_distinct("piece").alias("n")).where(F.col("n") == len(pieces))
        # At most PARTS numbers, so the scan can be limited to their folders.
        parts = [r["part"] for r in candidates.select("part").distinct().collect()]
        accounts = accounts.where(F.col("part").isin(parts)).join(candidates, ["part", "acid"], "left_semi")
    return accounts.where(F.col("address").ilike(pattern)).select("acid", "name")
