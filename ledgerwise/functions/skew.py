"""Skew-safe building blocks for per-account work over the ledger.

The ledger is heavily skewed: the pooled settlement account alone carries a
large share of all rows, and the head-office branch is the busiest branch.
A plain ``Window.partitionBy('acid')`` would send that whole account to one task.
Joins on ``acid`` need no help: Spark's adaptive execution splits their skewed
partitions. For windows there are

* **Time chunks.** An account's rows are split into chunks of its timeline
  (``chunk_hours`` wide). Per-account running sums become a window inside
  each (account, chunk) plus an offset, the total of the account's earlier
  chunks, computed over the much smaller chunk table. Rows with equal
  timestamps always share a chunk, so RANGE-frame ties stay exact.
  ``running_totals_over_ledger`` cuts only accounts too large for one task,
  so all others need neither chunks nor offsets.
  Whole-account totals attach the same way: aggregate per chunk, total per
  account over the chunk table, join back on (account, chunk).
* **Pieces.** Where the order of rows does not matter, ``by_piece`` lays rows out
  by key with one shuffle and deals only frequent keys over several pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default chunk width: one hour of an account's timeline.
CHUNK_HOURS = 1
# Rows of one key that a task sorts in one piece.
HOT_ROWS = 1_000_000

# Rows of a shuffle that a task gets on average, at most.
TASK_ROWS = 500_000
# Keys with more than this share of the rows are dealt over so many pieces.
FREQUENT_SHARE = 0.001
PIECES = 256

_CHUNK = "_chunk"
PIECE = "_piece"


def time_chunk(ts: str | Column, hours: int = CHUNK_HOURS) -> Column:
    """Hour-aligned chunk number of a ``timestamp_ntz``, free of time zones."""
    t = F.col(ts) if isinstance(ts, str) else ts
    hours_since_epoch = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast(
        "long"
    ) * 24 + F.hour(t)
    if hours == 1:
        return hours_since_epoch
    return F.floor(hours_since_epoch / F.lit(hours)).cast("long")


def _keys(key: str | Iterable[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def running_totals(
    rows: DataFrame,
    key: str | Iterable[str],
    ts: str,
    values: Mapping[str, Column],
    chunk_hours: int = CHUNK_HOURS,
    with_ties: bool = False,
    chunk: Column | None = None,
) -> DataFrame:
    """Append, per output name, the running sum of a value per key by time.

    Each output is the sum of the value over the rows of the same key whose
    ``ts`` is at or before this row's (a RANGE frame: rows with equal ``ts``
    share the total after all of them). With ``with_ties``, ``<name>_tie``
    holds the total of the row's own tie group, so ``name - name_tie`` is
    the total over strictly earlier rows.

    ``ts`` may be any orderable column; ``chunk`` then gives the chunk of a
    row, which must be non-decreasing in ``ts`` (by default, hour chunks of
    a timestamp).
    """
    keys = _keys(key)
    vcols = {f"_v_{n}": c for n, c in values.items()}
    r = rows.withColumn(_CHUNK, time_chunk(ts, chunk_hours) if chunk is None else chunk)
    for n, c in vcols.items():
        r = r.withColumn(n, c)

    totals = r.groupBy(*keys, _CHUNK).agg(*[F.sum(n).alias(n) for n in vcols])
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *keys,
        _CHUNK,
        *[F.sum(n).over(before).alias(f"{n}_off") for n in vcols],
    )

    within = Window.partitionBy(*keys, _CHUNK).orderBy(ts).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tie = Window.partitionBy(*keys, _CHUNK, ts)
    extra = []
    for n in vcols:
        extra.append(F.sum(n).over(within).alias(f"{n}_run"))
        if with_ties:
            extra.append(F.sum(n).over(tie).alias(f"{n}_tiesum"))
    r = r.select("*", *extra)

    out = r.join(offsets, [*keys, _CHUNK], "inner")
    result_cols = []
    for name, n in zip(values, vcols):
        result_cols.append(
            (F.coalesce(F.col(f"{n}_off"), F.lit(0)) + F.col(f"{n}_run")).alias(name)
        )
        if with_ties:
            result_cols.append(F.col(f"{n}_tiesum").alias(f"{name}_tie"))
    return out.select(*rows.columns, *result_cols)


def task_count(rows: DataFrame) -> int:
    """Partitions for a shuffle of ``rows``: the session's number, or more where tasks would get over ``TASK_ROWS`` rows."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, rows.count() // TASK_ROWS + 1)


def frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """Every key with more than ``FREQUENT_SHARE`` of the rows, and perhaps some rarer ones.

    They are at most ``1 / FREQUENT_SHARE`` keys. They are stored, so that all sides of a join see the same ones.
    """
    found = rows.where(F.col(key).isNotNull()).stat.freqItems([key], FREQUENT_SHARE)
    return found.select(F.explode(f"{key}_freqItems").alias(key), F.lit(True).alias("_frequent")).checkpoint()


def by_piece(rows: DataFrame, key: str, frequent: DataFrame, spread: str) -> DataFrame:
    """``rows`` shuffled by ``key`` and the new column ``_piece``: 0, or for frequent keys a hash of ``spread``."""
    piece = F.when(F.col("_frequent"), F.pmod(F.xxhash64(spread), F.lit(PIECES))).otherwise(0).cast("int")
    placed = rows.join(F.broadcast(frequent), key, "left").select(*rows.columns, piece.alias(PIECE))
    return placed.repartition(task_count(rows), key, PIECE)


def for_every_piece(per_key: DataFrame, key: str, frequent: DataFrame) -> DataFrame:
    """Rows that hold per key, once for each piece that ``by_piece`` may have given the key."""
    pieces = F.when(F.col("_frequent"), F.sequence(F.lit(0), F.lit(PIECES - 1))).otherwise(F.array(F.lit(0)))
    return per_key.join(F.broadcast(frequent), key, "left").select(*per_key.columns, F.explode(pieces).alias(PIECE))


def hot_key_widths(rows: DataFrame, key: str, ts: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Keys with more than ``hot_rows`` rows, and the hours of their timeline that hold about so many."""
    hour = time_chunk(ts)
    spans = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), (F.max(hour) - F.min(hour) + 1).alias("_span"))
    width = F.greatest(F.ceil(F.col("_span") * F.lit(hot_rows) / F.col("_n")), F.lit(1)).cast("long")
    return spans.where(F.col("_n") > hot_rows).select(key, width.alias("_hours"))


def running_totals_over_ledger(
    rows: DataFrame, stored: DataFrame, key: str, ts: str, name: str, value: Column, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Append ``name``, the running sum of ``value`` per key by time, with one shuffle of ``rows``.

    Rows with equal ``ts`` share the total after all of them. ``rows`` are sorted once, by key and time.
    Keys too large for one task are cut into ranges of their timeline, and each range is raised by the
    total of the earlier ones. ``stored`` holds the same keys and times, repeated rows allowed; it says
    which keys those are. They are at most one per ``hot_rows`` stored rows, so they can be broadcast:
    16 MB for a million million rows.
    """
    widths = F.broadcast(hot_key_widths(stored, key, ts, hot_rows))
    placed = rows.withColumn("_v", value).join(widths, key, "left")
    placed = placed.withColumn(_CHUNK, F.coalesce(F.floor(time_chunk(ts) / F.col("_hours")), F.lit(0)).cast("long"))
    before = Window.partitionBy(key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.where(F.col("_hours").isNotNull()).groupBy(key, _CHUNK).agg(F.sum("_v").alias("_total"))
    earlier = totals.select(key, _CHUNK, F.sum("_total").over(before).alias("_earlier"))
    within = Window.partitionBy(key, _CHUNK).orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumn("_run", F.sum("_v").over(within)).join(earlier, [key, _CHUNK], "left")
    return summed.select(*rows.columns, (F.coalesce("_earlier", F.lit(0)) + F.col("_run")).alias(name))


def running_totals_since(
    rows: DataFrame, key: str, ts: str, values: Mapping[str, Column], start: Column, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Rows at or after their key's ``start``, with running sums as ``running_totals`` gives them with ties.

    ``start`` is an aggregate over the key's rows; keys where it is null are left out. The sums cover
    earlier rows too. Rows are shuffled once; keys too large for one task are cut into ranges of their timeline.
    """
    rows = rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    busy = rows.join(F.broadcast(frequent_keys(rows, key)), key, "left_semi")
    hot = hot_key_widths(busy, key, ts, hot_rows).checkpoint()
    starts = rows.join(F.broadcast(hot), key, "left_semi").groupBy(key).agg(start.alias("_hot_start"))
    placed = rows.join(F.broadcast(hot.join(starts, key)), key, "left")
    placed = placed.withColumn(_CHUNK, F.coalesce(F.floor(time_chunk(ts) / F.col("_hours")), F.lit(0)).cast("long"))
    for n, c in values.items():
        placed = placed.withColumn(f"_v_{n}", c)
    totals = placed.where(F.col("_hours").isNotNull()).groupBy(key, _CHUNK).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = Window.partitionBy(key).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(key, _CHUNK, *[F.sum(f"_t_{n}").over(before).alias(f"_off_{n}") for n in values])
    whole = Window.partitionBy(key, _CHUNK)
    within = whole.orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.repartition(task_count(rows), key, _CHUNK).select(
        "*",
        F.coalesce("_hot_start", start.over(whole)).alias("_start"),
        *[F.sum(f"_v_{n}").over(within).alias(f"_run_{n}") for n in values],
        *[F.sum(f"_v_{n}").over(within.rangeBetween(Window.currentRow, Window.currentRow)).alias(f"{n}_tie") for n in values],
    )
    # Only cut keys have earlier ranges: about one per ``hot_rows`` rows.
    summed = summed.where(F.col(ts) >= F.col("_start")).join(F.broadcast(earlier), [key, _CHUNK], "left")
    return summed.select(
        *rows.columns, *[(F.coalesce(f"_off_{n}", F.lit(0)) + F.col(f"_run_{n}")).alias(n) for n in values], *[f"{n}_tie" for n in values]
    )


def group_totals(
    rows: DataFrame,
    key: str | Iterable[str],
    ts: str,
    values: Mapping[str, Column],
    chunk_hours: int = CHUNK_HOURS,
) -> DataFrame:
    """Append, per output name, the total of a value over the row's whole key.

    Equivalent to ``F.sum(value).over(Window.partitionBy(key))``, but the
    totals are built from per-chunk partial sums and joined back on
    (key, chunk), so no task ever holds all rows of a hot key.
    """
    keys = _keys(key)
    vcols = {f"_v_{n}": c for n, c in values.items()}
    r = rows.withColumn(_CHUNK, time_chunk(ts, chunk_hours))
    for n, c in vcols.items():
        r = r.withColumn(n, c)
    per_chunk = r.groupBy(*keys, _CHUNK).agg(*[F.sum(n).alias(n) for n in vcols])
    whole = Window.partitionBy(*keys)
    per_chunk = per_chunk.select(
        *keys,
        _CHUNK,
        *[F.sum(n).over(whole).alias(name) for name, n in zip(values, vcols)],
    )
    return (
        r.select(*rows.columns, _CHUNK)
        .join(per_chunk, [*keys, _CHUNK], "inner")
        .select(*rows.columns, *values.keys())
    )


def previous_time(
    rows: DataFrame,
    key: str | Iterable[str],
    ts: str,
    name: str,
    chunk_hours: int = CHUNK_HOURS,
    tasks: int | None = None,
) -> DataFrame:
    """Append ``name``: the latest ``ts`` of the same key strictly before this row's.

    Equivalent to a ``lag`` over the key's distinct times, without sending a
    hot key to one task. The distinct (key, time) pairs get their previous
    time inside their (key, chunk); the first time of a chunk takes the
    latest time of the key's earlier chunks, from a window over the small
    per-chunk table. Rows with equal times share the same previous time.
    Rows with a NULL key or time get NULL. ``tasks`` is the number of partitions
    that the rows are dealt over, by default as many as ``task_count`` gives.
    """
    keys = _keys(key)
    r = rows.withColumn(_CHUNK, time_chunk(ts, chunk_hours)).repartition(tasks or task_count(rows), *keys, _CHUNK)
    times = r.where(F.col(ts).isNotNull()).select(*keys, _CHUNK, ts).distinct()
    in_chunk = Window.partitionBy(*keys, _CHUNK).orderBy(ts)
    times = times.withColumn("_prev_in", F.lag(ts).over(in_chunk))
    chunk_last = times.groupBy(*keys, _CHUNK).agg(F.max(ts).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy(_CHUNK)
    chunk_last = chunk_last.select(*keys, _CHUNK, F.lag("_last").over(earlier).alias("_prev_chunk"))
    prev = times.join(chunk_last, [*keys, _CHUNK], "inner").select(
        *keys, _CHUNK, ts, F.coalesce("_prev_in", "_prev_chunk").alias(name)
    )
    return r.join(prev, [*keys, _CHUNK, ts], "left").select(*rows.columns, name)
