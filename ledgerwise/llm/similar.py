"""Exact similarity join of texts by the Jaccard measure of their word shingles.

Texts are points of the metric space that the Jaccard distance spans. Two texts within the
distance ``1 - SIMILARITY`` of each other are linked, and linked texts form groups. The join
finds every link that matters for the groups without comparing all pairs:

1. Equal sets are one point. Each point is entered under its rarest shingles, just enough of
   them that two linked points always share one (prefix filter). Shingles entered by one
   point only are dropped. Each of the others is a region.
2. Each region has a pivot, and its points are compared with it. Points near the pivot are
   one group already. This is repeated with new pivots for the regions that still hold
   several groups, so a large cluster of near copies collapses without its pairs being
   listed.
3. The remaining pairs of a region are compared directly, but only between different groups
   and inside the windows that the triangle inequality leaves: linked points differ by at
   most ``1 - SIMILARITY`` in their distance to the pivot. Length, position and number of the
   shingles that both are entered under rule out most of the rest before texts are sent.

``repeats`` asks less: which texts are linked to an earlier one. It uses the same regions, but
compares their points with the most copied ones first. Only points without an earlier link by
then are compared with all earlier points of their regions.

Only shingles more frequent than one in ``COMMON`` are known as common, so at most that many
reach the tasks; among the others, rarity is by hash. Any order gives the same links.

Defined results: a text with fewer than five words is one shingle; NULL, empty and wordless
texts have no shingles, link with nothing and form groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.components import connected_components
from ledgerwise.sources.files import Scratch
from ledgerwise.sources.snapshot import work_dir
from ledgerwise.llm.text import NOT_SPACE, blocks, mixed, words_of

SHINGLE = 5
#: Linked when 100 * shared >= SIMILARITY * united.
SIMILARITY = 80
COMMON = 1 << 20
PIVOT_ROUNDS = 3
#: Points of each region that all later ones are compared with first.
LEADS = 4


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a block's texts, and where each text's begin. Repeats are kept."""
    w = words_of(data, bounds, NOT_SPACE, lower=True)
    hashes, start = w.windows(SHINGLE)
    n = np.diff(w.first)
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    if len(short):
        whole = [mixed(np.add.reduce(w.hashes[a:b] * (np.arange(1, b - a + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(b - a)), keepdims=True)) for a, b in zip(w.first[short], w.first[short + 1])]
        hashes = np.concatenate((hashes, *whole))
        start = np.append(start, w.first[short])
        order = np.argsort(start, kind="stable")
        hashes, start = hashes[order], start[order]
    return hashes, np.searchsorted(start, w.first)


def _common(items: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that make up more than one in COMMON of all, and their order of rarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            for _, data, bounds in blocks(batch.column(0)):
                hashes = shingles(data, bounds)[0]
                found, n = np.unique(hashes, return_counts=True)
                total += len(hashes)
                held.append((found[n > 1], n[n > 1]))
        found, at = np.unique(np.concatenate([h for h, _ in held] or [np.zeros(0, np.uint64)]), return_inverse=True)
        n = np.bincount(at, np.concatenate([c for _, c in held] or [np.zeros(0)]), len(found)).astype(np.int64)
        keep = n > max(1, total / COMMON)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found[keep].view(np.int64), 0)), pa.array(np.append(n[keep], 0)), pa.array(np.append(np.zeros(keep.sum(), np.int64), total))],
            ["token", "n", "total"],
        )

    counted = items.select("text").mapInArrow(run, "token long, n long, total long").groupBy("token").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).checkpoint()
    total = counted.agg(F.sum("total")).first()[0] or 0
    rows = counted.where(F.col("n") > max(1, total // COMMON)).select("token", "n").toPandas()
    tokens = rows["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], rows["n"].to_numpy(np.int64)[order]


def _points(items: DataFrame) -> DataFrame:
    """Each item's point: a hash of its set, the set's size and its rarest shingles in order, once per block of copies."""
    tokens, counts = _common(items)
    levels = np.unique(counts, return_inverse=True)[1] + 1
    levels = levels.astype(np.min_scalar_type(levels.max(initial=0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in blocks(batch.column(1)):
                hashes, first = shingles(data, bounds)
                doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
                # By text, count and hash. Small integers are sorted much faster than large ones.
                order = np.argsort(hashes)
                if len(tokens):
                    sorted_ = hashes[order]
                    at = np.minimum(np.searchsorted(tokens, sorted_), len(tokens) - 1)
                    order = order[np.argsort(np.where(tokens[at] == sorted_, levels[at], 0).astype(levels.dtype), kind="stable")]
                order = order[np.argsort(doc[order].astype(np.min_scalar_type(len(first))), kind="stable")]
                hashes, doc = hashes[order], doc[order]
                new = np.append(True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]))[: len(hashes)]
                hashes, doc = hashes[new], doc[new]
                n = np.bincount(doc, minlength=len(first) - 1)
                start = np.append(0, np.cumsum(n))
                point = np.zeros(len(n), np.uint64)
                np.add.at(point, doc, mixed(hashes))
                name = mixed(point + n.astype(np.uint64))
                # Copies have the same entries; those of the first in the block are enough.
                first_copy = np.zeros(len(n), bool)
                first_copy[np.unique(name, return_index=True)[1]] = True
                entered = np.where((n > 0) & first_copy, n - (SIMILARITY * n + 99) // 100 + 1, 0)
                kept = np.arange(len(hashes)) - start[doc] < entered[doc]
                prefix = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(entered)).astype(np.int32)), pa.array(hashes[kept].view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(n)), pa.array(name.view(np.int64)), pa.array(n), prefix],
                    ["key", "point", "n", "prefix"],
                )

    kind = items.schema["key"].dataType.simpleString()
    return items.select("key", "text").mapInArrow(run, f"key {kind}, point long, n long, prefix array<long>")


def _distances(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The exact number of ``shared`` shingles of each pair of points a and b, whose sets have sizes na and nb."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = []
                for column in (4, 5):
                    own: list[np.ndarray] = []
                    for _, data, bounds in blocks(part.column(column)):
                        hashes, first = shingles(data, bounds)
                        own += [np.unique(hashes[x:y]) for x, y in zip(first[:-1], first[1:])]
                    sets.append(own)
                shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)]
                yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(shared, pa.int64())], ["a", "b", "na", "nb", "shared"])

    one = texts.select(F.col("point").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("point").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "na", "nb", "text_a", "text_b")
    return both.mapInArrow(run, "a long, b long, na long, nb long, shared long")


def _like_sizes(n: Column, m: Column) -> Column:
    return 100 * F.least(n, m) >= SIMILARITY * F.greatest(n, m)


def _entered_together(n: Column, m: Column, entered: Column) -> Column:
    """Whether sets of sizes n and m can be linked if both are entered under that many shingles.

    Of the set whose entries end first in the order of rarity, only the rest can be shared beyond them.
    """
    beyond = F.ceil(SIMILARITY * F.greatest(n, m) / 100) - 1
    return (100 + SIMILARITY) * (entered + beyond) >= SIMILARITY * (n + m)


def _possible(n: Column, m: Column, i: Column, j: Column) -> Column:
    """Whether sets of sizes n and m can be linked if their first common shingle is at i and j."""
    needed = SIMILARITY * (n + m)
    return _like_sizes(n, m) & ((100 + SIMILARITY) * F.least(n - i, m - j) >= needed)


def _linked() -> Column:
    return 100 * F.col("shared") >= SIMILARITY * (F.col("na") + F.col("nb") - F.col("shared"))


def groups(items: DataFrame) -> DataFrame:
    """Each item's ``key``, its number of distinct shingles ``n`` and its ``group``: the smallest key it is linked to.

    ``items`` has the columns key and text. Keys are unique and can be ordered.
    """
    spark = items.sparkSession
    with Scratch(spark, work_dir(spark, "similar")) as scratch:
        return _groups(items, scratch).checkpoint()


def repeats(items: DataFrame) -> DataFrame:
    """The ``key`` of each item that is linked to an item with a smaller key; ``items`` as for ``groups``."""
    spark = items.sparkSession
    with Scratch(spark, work_dir(spark, "similar")) as scratch:
        return _repeats(items, scratch).checkpoint()


def _regions(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """The entries whose shingle other points of a possible length are entered under too."""
    # Compared where they are gathered, so that entries are shuffled once; most shingles have one point only.
    same = Window.partitionBy("token")
    ends = entries.withColumn("lo", F.min("point").over(same)).withColumn("hi", F.max("point").over(same))
    # Few entries are left, so they are stored: both uses below would shuffle all entries again.
    shared = scratch.store(ends.where("lo < hi").drop("lo", "hi").distinct())
    # Linked sets differ in size by a factor of 100 / SIMILARITY at most, so by one band.
    banded = shared.withColumn("band", F.floor(F.log(100 / SIMILARITY, F.col("n"))))
    near = F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band")
    counts = banded.groupBy("token", "band").count().select("token", near, "count")
    possible = counts.groupBy("token", "band").agg(F.sum("count").alias("count")).where("count > 1").select("token", "band")
    return banded.join(possible, ["token", "band"]).drop("band")


def _placed(items: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The items' points, each point's first key and number of copies, the regions, and the texts of their points."""
    spark = items.sparkSession
    # All entries take up much more than the shared ones and go before texts are compared.
    with Scratch(spark, work_dir(spark, "entries")) as first:
        entered = first.store(_points(items))
        regions = scratch.store(_regions(entered.select("point", "n", F.posexplode("prefix").alias("i", "token")), first))
        placed = scratch.store(entered.drop("prefix"))
    points = placed.where("n > 0").groupBy("point").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    wanted = regions.select("point").distinct().join(points, "point")
    # Hashing the few wanted keys spares sorting all texts.
    texts = scratch.store(items.join(wanted.hint("shuffle_hash"), items["key"] == wanted["first"]).select("point", "first", "copies", "text"))
    return placed, points, regions, texts


def _near(x: DataFrame, y: DataFrame, entered: DataFrame) -> DataFrame:
    """The pairs of a point of entries x and an earlier one of y that can be linked, once each.

    A linked pair's first common shingle is at a possible position in both. That is asked where
    entries are joined, so that the unlike variants in a large region do not meet in pairs.
    ``entered`` holds the shingles that each point is entered under.
    """
    n, m = F.col("x.n"), F.col("y.n")
    met = (F.col("x.token") == F.col("y.token")) & (F.col("x.first") > F.col("y.first")) & _possible(n, m, F.col("x.i"), F.col("y.i"))
    pairs = x.alias("x").join(y.alias("y"), met).select(F.col("x.point").alias("a"), F.col("y.point").alias("b"), n.alias("na"), m.alias("nb"))
    one = entered.select(F.col("point").alias("a"), F.col("tokens").alias("of_a"))
    other = entered.select(F.col("point").alias("b"), F.col("tokens").alias("of_b"))
    together = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.distinct().join(one, "a").join(other, "b")
    return both.where(_entered_together(F.col("na"), F.col("nb"), together)).select("a", "b", "na", "nb")


def _repeats(items: DataFrame, scratch: Scratch) -> DataFrame:
    placed, points, regions, texts = _placed(items, scratch)
    entered = scratch.store(regions.groupBy("point").agg(F.collect_list("token").alias("tokens")))
    regions = scratch.store(regions.join(texts.select("point", "first", "copies").distinct(), "point"))
    order = Window.partitionBy("token").orderBy(F.desc("copies"), "first")
    leads = regions.withColumn("lead", F.row_number().over(order)).where(F.col("lead") <= LEADS)
    measured = scratch.store(_distances(_near(regions, leads, entered), texts))
    linked = measured.where(_linked()).select(F.col("a").alias("point")).distinct()

    # In smaller regions all points are leads, so all pairs have been compared.
    wide = regions.join(regions.groupBy("token").count().where(F.col("count") > LEADS).select("token"), "token", "left_semi")
    rest = _near(wide.join(linked, "point", "left_anti"), wide, entered).join(measured, ["a", "b"], "left_anti").select("a", "b", "na", "nb")
    linked = linked.unionAll(_distances(rest, texts).where(_linked()).select("a")).distinct().withColumn("linked", F.lit(True))

    found = points.join(linked, "point", "left").where("copies > 1 or linked")
    return placed.join(found, "point").where("linked or key > first").select("key")


def _groups(items: DataFrame, scratch: Scratch) -> DataFrame:
    placed, points, regions, texts = _placed(items, scratch)
    links = None
    grouped = regions.withColumn("group", F.col("point"))
    for turn in range(PIVOT_ROUNDS):
        order = F.struct(F.xxhash64("point", F.lit(turn)).alias("o"), "point", "n", "i", "group")
        pivots = grouped.groupBy("token").agg(F.min(order).alias("p"), F.min("group").alias("lo"), F.max("group").alias("hi"))
        open_ = grouped.join(pivots.where("lo < hi").select("token", "p"), "token")
        near = open_.where((F.col("group") != F.col("p.group")) & _possible(F.col("n"), F.col("p.n"), F.col("i"), F.col("p.i")))
        pairs = near.select(F.col("point").alias("a"), F.col("p.point").alias("b"), F.col("n").alias("na"), F.col("p.n").alias("nb"))
        measured = scratch.store(_distances(pairs.distinct(), texts))
        if turn == 0:
            away = measured.select(
                F.col("a").alias("point"), F.col("b").alias("pivot"),
                (1 - F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("away"),
            )
            pivot = pivots.select("token", F.col("p.point").alias("pivot"))
            regions = scratch.store(regions.join(pivot, "token").join(away, ["point", "pivot"], "left").drop("pivot"))
        found = measured.where(_linked()).select("a", "b")
        links = found if links is None else links.unionAll(found)
        component = connected_components(links)
        grouped = regions.join(component, regions["point"] == component["node"], "left").select(
            *regions.columns, F.coalesce("component", "point").alias("group")
        )

    mixed_regions = grouped.groupBy("token").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi").select("token")
    left = scratch.store(grouped.join(mixed_regions, "token"))
    x, y = left.alias("x"), left.alias("y")
    window = F.coalesce(F.abs(F.col("x.away") - F.col("y.away")) <= (100 - SIMILARITY) / 100 + 1e-9, F.lit(True))
    rest = x.join(y, F.col("x.token") == F.col("y.token")).where(
        (F.col("x.point") < F.col("y.point")) & (F.col("x.group") != F.col("y.group")) & window & _like_sizes(F.col("x.n"), F.col("y.n"))
    )
    rest = (
        rest.groupBy(F.col("x.point").alias("a"), F.col("y.point").alias("b"), F.col("x.n").alias("na"), F.col("y.n").alias("nb"))
        .agg(F.min("x.i").alias("i"), F.min("y.i").alias("j"), F.count(F.lit(1)).alias("entered"))
        .where(_possible(F.col("na"), F.col("nb"), F.col("i"), F.col("j")) & _entered_together(F.col("na"), F.col("nb"), F.col("entered")))
        .select("a", "b", "na", "nb")
    )
    links = links.unionAll(scratch.store(_distances(rest, texts).where(_linked()).select("a", "b")))

    component = connected_components(links)
    named = points.select("point", "first").join(component, F.col("point") == F.col("node"), "left")
    named = named.select("point", "first", F.coalesce("component", "point").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("group"))
    group = named.join(least, "component").select("point", "group")
    return placed.select("key", "n", F.when(F.col("n") > 0, F.col("point")).alias("point")).join(group, "point", "left").select(
        "key", "n", F.coalesce("group", "key").alias("group")
    )
