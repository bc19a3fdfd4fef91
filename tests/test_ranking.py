"""Distributed positions and blocked prefix merges against plain Python."""

import random

from pyspark.sql import functions as F

from tallyline.operators.ranking import prefix_merge, with_row_number


def test_row_number_is_dense_and_ordered(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(20), f"k{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(9)
    got = [(r.rank, r.v, r.k) for r in with_row_number(df, [F.col("v").desc(), F.col("k")]).orderBy("rank").collect()]
    expected = sorted(rows, key=lambda t: (-t[0], t[1]))
    assert got == [(i + 1, v, k) for i, (v, k) in enumerate(expected)]


def test_prefix_merge_sums_with_several_levels(spark):
    values = [random.Random(1).randrange(100) + i for i in range(200)]
    items = spark.createDataFrame(list(enumerate(values)), "seq bigint, value bigint")
    out = prefix_merge(items, "seq", "value", lambda a, b: a + b, width=3)
    got = [r.prefix for r in out.orderBy("seq").collect()]
    running, acc = [], 0
    for v in values:
        acc += v
        running.append(acc)
    assert got == running


def test_prefix_merge_top_k_lists(spark):
    rng = random.Random(5)
    lists = [sorted(rng.sample(range(1000), rng.randrange(0, 4))) for _ in range(40)]
    items = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "seq bigint, value array<int>")
    out = prefix_merge(items, "seq", "value", lambda a, b: F.slice(F.array_sort(F.concat(a, b)), 1, 3), width=4)
    got = [list(r.prefix) for r in out.orderBy("seq").collect()]
    seen, expected = [], []
    for x in lists:
        seen = sorted(seen + x)[:3]
        expected.append(seen)
    assert got == expected


def test_cumulative_by_blocks_with_gaps(spark):
    from tallyline.operators.ranking import cumulative_by_blocks
    rng = random.Random(11)
    keys = sorted(rng.sample(range(10_000, 20_000), 300))
    rows = [(k, rng.randrange(-50, 50), rng.uniform(-5, 5), rng.uniform(-5, 5)) for k in keys]
    df = spark.createDataFrame(rows, "k bigint, v bigint, x double, y double")
    out = cumulative_by_blocks(df, "k", sums=["v"], maxes=["x"], mins=["y"], block=16, prefix="c_")
    got = [(r.k, r.c_v, r.c_x, r.c_y) for r in out.orderBy("k").collect()]
    total, top, low = 0, None, None
    expected = []
    for k, v, x, y in rows:
        total += v
        top = x if top is None else max(top, x)
        low = y if low is None else min(low, y)
        expected.append((k, total, top, low))
    assert got == expected
