"""Sharding by a k-d tree over document metadata.

The space of documents is split again and again along the dimension in which a part is
widest, at the point that divides its bytes in proportion to the shards on either side,
until every part is one shard. Neighbouring documents (of like size and language) so share
a shard, and shards hold nearly equal bytes.

A weighted median is found without sorting: each pass sums bytes per bucket of the
coordinate, and the next pass looks into the one bucket that holds the median. The driver
sees at most 4096 sums per part and pass. Documents with equal coordinates are
ordered by a checksum of their text, so copies stay together unless they outweigh
``HOLD`` of a shard; only then is their group cut, by a hash of the key.

Defined results: a NULL text has size 16 and the checksum of an empty text; NULL metadata
sorts first; an empty table gives an empty result; with fewer documents than shards some
shards stay empty; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OVERHEAD = 16
HOLD = 0.002
SLOT_ROWS = 100_000

#: A place holds 22 bits of the dimension's value, 20 of the text's checksum and 20 of the key's hash.
VALUE_BITS, CRC_BITS, KEY_BITS = 22, 20, 20
BUCKET_BITS = 12


@dataclass
class Part:
    """A node of the tree, holding shards first to first + shards - 1; places below the cut go left."""

    shards: int
    first: int = 0
    dim: int = 0
    cut: int = 0
    left: Part | None = None
    right: Part | None = None

    def split(self) -> None:
        half = self.shards // 2
        self.left, self.right = Part(half, self.first), Part(self.shards - half, self.first + half)

    def leaves(self) -> list[Part]:
        return self.left.leaves() + self.right.leaves() if self.left else [self]

    def shard(self) -> Column:
        """The first shard number of the leaf that a document falls into."""
        if not self.left:
            return F.lit(self.first)
        return F.when(F.col(f"p{self.dim}") < self.cut, self.left.shard()).otherwise(self.right.shard())


def _points(docs: DataFrame, dims: Sequence[str], text: str, key: str) -> DataFrame:
    """Key, size, checksum and the document's place in every dimension."""
    whole = F.coalesce(F.col(text), F.lit(""))
    crc = F.crc32(whole.cast("binary"))
    size = (F.octet_length(whole) + OVERHEAD).cast("long")
    top = (1 << VALUE_BITS) - 1

    def place(dim: str) -> Column:
        if dim == "size":
            value = size
        elif docs.schema[dim].dataType.typeName() == "string":
            value = F.shiftright(F.crc32(F.col(dim).cast("binary")), 32 - VALUE_BITS)
        else:
            value = F.col(dim).cast("long")
        value = F.greatest(F.lit(0), F.least(F.coalesce(value, F.lit(0)), F.lit(top))).cast("long")
        copies = F.shiftleft(F.shiftright(crc, 32 - CRC_BITS), KEY_BITS)
        return F.shiftleft(value, CRC_BITS + KEY_BITS) + copies + F.shiftrightunsigned(F.xxhash64(key), 64 - KEY_BITS)

    places = [place(d).alias(f"p{i}") for i, d in enumerate(dims)]
    return docs.select(F.col(key), size.alias("size"), crc.alias("text_crc32"), *places)


def _cut(points: DataFrame, parts: list[Part], dims: int, hold: float) -> None:
    """Choose the dimension and the cut of every given part, all in the same passes.

    ``points`` has each document's part in ``part``.
    """
    spread = points.groupBy("part").agg(
        F.sum("size").alias("bytes"), *[(F.max(f"p{i}") - F.min(f"p{i}")).alias(f"w{i}") for i in range(dims)]
    )
    found = {r.part: r for r in spread.collect()}
    whole = [max((r[f"w{i}"] for r in found.values()), default=0) or 1 for i in range(dims)]
    open_ = {}
    for p in parts:
        if p.first in found:
            r = found[p.first]
            p.dim = max(range(dims), key=lambda i: r[f"w{i}"] / whole[i])
            open_[p.first] = (p, r.bytes * (p.shards // 2) / p.shards, VALUE_BITS + CRC_BITS + KEY_BITS)
    while open_:
        search = points.sparkSession.createDataFrame(
            [(k, p.dim, p.cut, max(0, bits - BUCKET_BITS)) for k, (p, _, bits) in open_.items()],
            "part int, dim int, low long, shift int",
        )
        place = F.element_at(F.array(*[F.col(f"p{i}") for i in range(dims)]), F.col("dim") + 1) - F.col("low")
        inside = points.join(F.broadcast(search), "part").withColumn("bucket", F.call_function("shiftright", place, F.col("shift")))
        inside = inside.where(F.col("bucket").between(0, (1 << BUCKET_BITS) - 1))
        by_part: dict[int, list[tuple[int, int]]] = {k: [] for k in open_}
        for r in inside.groupBy("part", "bucket").agg(F.sum("size").alias("bytes")).collect():
            by_part[r.part].append((r.bucket, r.bytes))
        for k, (p, want, bits) in list(open_.items()):
            shift = max(0, bits - BUCKET_BITS)
            for bucket, weight in sorted(by_part[k]):
                if want <= weight:
                    break
                want -= weight
            p.cut += bucket << shift
            if weight <= hold or not shift:
                p.cut += (1 << shift) if 2 * want > weight else 0
                del open_[k]
            else:
                open_[k] = (p, want, shift)


def shard(
    docs: DataFrame, shards: int, dims: Sequence[str] = ("size", "lang"), text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Each document's ``size``, ``text_crc32``, ``shard`` and ``slot`` (its place in the shard, from 0).

    ``dims`` names metadata columns, or ``size`` for the document's bytes with its overhead.
    """
    points = _points(docs, dims, text, key).checkpoint()
    total = points.agg(F.sum("size")).first()[0] or 0
    tree = Part(shards)
    while parts := [p for p in tree.leaves() if p.shards > 1]:
        placed = points.withColumn("part", tree.shard())
        _cut(placed.where(F.col("part").isin([p.first for p in parts])), parts, len(dims), HOLD * total / shards)
        for p in parts:
            p.split()
    return _slots(points.select(key, "size", "text_crc32", tree.shard().alias("shard")), key)


def _slots(placed: DataFrame, key: str) -> DataFrame:
    """Number each shard's documents from 0, in runs of about SLOT_ROWS rows."""
    most = placed.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    runs = placed.withColumn("run", F.pmod(F.xxhash64(key, F.lit("run")), F.lit(1 + most // SLOT_ROWS)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    counts = runs.groupBy("shard", "run").count()
    starts = counts.select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "run").orderBy(key, "text_crc32"))
    numbered = runs.withColumn("n", number).join(starts, ["shard", "run"])
    return numbered.select(key, "size", "text_crc32", "shard", (F.col("start") + F.col("n") - 1).alias("slot"))
