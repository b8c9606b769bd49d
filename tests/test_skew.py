"""The skew-safe helpers equal their plain Spark counterparts, hot paths included."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerwise.functions.skew import (
    PIECE,
    by_piece,
    for_every_piece,
    frequent_keys,
    group_totals,
    previous_time,
    running_totals,
    running_totals_over_ledger,
    running_totals_since,
)


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    data = []
    for i in range(600):
        # Account 1 is hot: about half of all rows, many at the same instants.
        acid = 1 if rnd.random() < 0.5 else rnd.randint(2, 40)
        t = base + dt.timedelta(hours=rnd.randint(0, 200) // 3 * 3, seconds=rnd.choice([0, 0, 7]))
        amt = Decimal(rnd.randint(-5000, 5000)) / 100
        data.append((i, acid, t, amt))
    return spark.createDataFrame(data, "tno long, acid long, dot timestamp_ntz, amt decimal(12,2)")


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("hours", [1, 5, 1000])
def test_running_totals_equal_a_range_window(rows, hours):
    w = Window.partitionBy("acid").orderBy("dot").rangeBetween(Window.unboundedPreceding, 0)
    tie = Window.partitionBy("acid", "dot")
    expected = rows.select(
        "tno", F.sum("amt").over(w).alias("s"), F.sum("amt").over(tie).alias("t")
    )
    got = running_totals(rows, "acid", "dot", {"s": F.col("amt")}, chunk_hours=hours, with_ties=True)
    assert collect(got, "tno", "s", "s_tie") == collect(expected, "tno", "s", "t")


@pytest.mark.parametrize("hot", [10, 150, 10**6])
def test_running_totals_over_a_ledger_equal_a_range_window(rows, hot):
    w = Window.partitionBy("acid").orderBy("dot").rangeBetween(Window.unboundedPreceding, 0)
    expected = rows.select("tno", F.sum("amt").over(w).alias("s"))
    got = running_totals_over_ledger(rows, rows.unionAll(rows), "acid", "dot", "s", F.col("amt"), hot)
    assert got.columns == [*rows.columns, "s"] and collect(got, "tno", "s") == collect(expected, "tno", "s")


def test_group_totals_equal_a_whole_partition_window(rows):
    expected = rows.select("tno", F.sum("amt").over(Window.partitionBy("acid")).alias("s"))
    got = group_totals(rows, "acid", "dot", {"s": F.col("amt")}, chunk_hours=2)
    assert collect(got, "tno", "s") == collect(expected, "tno", "s")


@pytest.mark.parametrize("hours", [1, 5, 1000])
def test_previous_time_equals_a_brute_force_lag(spark, rows, hours):
    odd = spark.createDataFrame(
        [
            (9001, None, dt.datetime(2024, 1, 2), Decimal("1.00")),
            (9002, 1, None, Decimal("2.00")),
            (9003, 41, dt.datetime(2024, 1, 3, 23, 59, 59), Decimal("3.00")),
            (9004, 41, dt.datetime(2024, 1, 4, 0, 0, 0), Decimal("4.00")),
            (9005, 41, dt.datetime(2024, 1, 4, 0, 0, 0), Decimal("5.00")),
        ],
        rows.schema,
    )
    data = rows.unionByName(odd)
    got = collect(previous_time(data, "acid", "dot", "prev", chunk_hours=hours), "tno", "prev")

    local = [(r["tno"], r["acid"], r["dot"]) for r in data.collect()]
    expected = []
    for tno, acid, t in local:
        earlier = [
            u for _, a, u in local
            if acid is not None and t is not None and a == acid and u is not None and u < t
        ]
        expected.append((tno, max(earlier) if earlier else None))
    assert got == sorted(expected)


def test_frequent_keys_are_dealt_over_pieces_and_still_meet_their_values(spark):
    # Key 7 has half of the rows; the others are too rare to be cut.
    rows = spark.range(40_000).select("id", F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("acid"))
    frequent = frequent_keys(rows, "acid")
    placed = by_piece(rows, "acid", frequent, "id")
    assert placed.where("acid = 7").select(PIECE).distinct().count() > 100
    values = rows.select("acid").distinct().withColumn("double", F.col("acid") * 2)
    joined = placed.join(for_every_piece(values, "acid", frequent), ["acid", PIECE])
    assert joined.where("double = 2 * acid").count() == joined.count() == 40_000


@pytest.mark.parametrize("hot", [10, 10**6])
def test_running_totals_since_a_start_equal_range_windows(rows, hot):
    # Only keys with a row in the newest part are revised, from that row's time on.
    new = F.min(F.when(F.col("tno") >= 580, F.col("dot")))
    w = Window.partitionBy("acid").orderBy("dot").rangeBetween(Window.unboundedPreceding, 0)
    expected = rows.select(
        "tno", "dot", F.sum("amt").over(w).alias("s"), F.sum("amt").over(Window.partitionBy("acid", "dot")).alias("s_tie"),
        new.over(Window.partitionBy("acid")).alias("start"),
    ).where("dot >= start")
    got = running_totals_since(rows, "acid", "dot", {"s": F.col("amt")}, new, hot)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1
    assert collect(got, "tno", "s", "s_tie") == collect(expected, "tno", "s", "s_tie")
