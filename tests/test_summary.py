"""Summaries, top records and their merges on hand-built records."""

import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.operators import summary as S
from tallyline.plans.amounts import summary_lines, summary_value_rows, top_value_rows

# Nine records in two batches (one partition each) with a repeated id, ties and a negative amount.
RECORDS = [
    (0, 0, "ID_00000a", 10.00), (1, 0, "ID_00000d", 50.05), (2, 0, "ID_00000c", 30.10),
    (3, 0, "ID_00000b", 50.05), (4, 0, "ID_00000e", 5.15), (5, 0, "ID_00000d", 40.00),
    (6, 0, "ID_00000f", 20.00), (7, 1, "ID_000001", 30.10), (8, 1, "ID_000002", -2.50),
]
SCHEMA = "seq bigint, batch_id bigint, id string, amount double"


def records(spark, rows=RECORDS):
    return spark.createDataFrame(rows, SCHEMA)


def test_summary_of_all_records(spark):
    row = S.summarize(records(spark)).first()
    assert (row.max_amount, row.min_amount, row.cnt) == (50.05, -2.5, 9)
    assert round(row.sum_amount, 2) == 232.95 and round(row.avg_amount, 2) == 25.88


def test_summary_without_records(spark):
    row = S.summarize(records(spark, [])).first()
    assert (row.max_amount, row.min_amount, row.sum_amount, row.cnt, row.avg_amount) == (None, None, 0.0, 0, None)


def test_ranked_top_keeps_repeated_ids_and_earlier_ties(spark):
    top = S.ranked_top(records(spark), 5, ["seq"]).orderBy("rank").collect()
    assert [(r.rank, r.id, r.amount) for r in top] == [
        (1, "ID_00000d", 50.05), (2, "ID_00000b", 50.05), (3, "ID_00000d", 40.0),
        (4, "ID_00000c", 30.10), (5, "ID_000001", 30.10)]


def test_report_and_lists(spark):
    recs = records(spark)
    partial = S.partial_summary(recs)
    top = S.ranked_top(recs, 5, ["seq"])
    lines = [r.line for r in summary_lines(partial, top).orderBy("line_no").collect()]
    assert lines == ["max: 50.05", "min: -2.50", "sum: 232.95", "cnt: 9", "avg: 25.88", "top5:",
                     "\tID_00000d: 50.05", "\tID_00000b: 50.05", "\tID_00000d: 40.00", "\tID_00000c: 30.10",
                     "\tID_000001: 30.10"]
    lists = summary_value_rows(partial).unionByName(top_value_rows(top)).collect()
    by_key = {}
    for r in sorted(lists, key=lambda r: (r.key, r.pos)):
        by_key.setdefault(r.key, []).append(r.value)
    assert by_key == {
        "poc:agg:name": ["max", "min", "sum", "cnt", "avg"],
        "poc:agg:value": ["50.05", "-2.50", "232.95", "9", "25.88"],
        "poc:top5:name": ["ID_00000d", "ID_00000b", "ID_00000d", "ID_00000c", "ID_000001"],
        "poc:top5:value": ["50.05", "50.05", "40.00", "30.10", "30.10"]}


def test_empty_report(spark):
    empty = records(spark, [])
    lines = [r.line for r in summary_lines(S.partial_summary(empty), S.ranked_top(empty, 5, ["seq"]))
             .orderBy("line_no").collect()]
    assert lines == ["max: null", "min: null", "sum: 0.00", "cnt: 0", "avg: null", "top5:"]


def test_partition_top_rule_matches_the_original_numbers(spark):
    recs = records(spark)
    top = S.top_per_group(recs, ["batch_id"], 5, ["seq"])
    first = top.where("batch_id = 0").agg(F.sum("amount"), F.count("*")).first()
    assert (round(first[0], 2), first[1]) == (190.20, 5)
    both = top.agg(F.sum("amount"), F.count("*")).first()
    assert (round(both[0], 2), both[1]) == (217.80, 7)


def test_merging_any_split_equals_the_whole(spark):
    rng = random.Random(7)
    rows = [(i, 0, f"ID_{rng.randrange(50):06x}", round(rng.uniform(-300, 300), rng.choice([0, 2, 4])))
            for i in range(300)]
    whole = S.summarize(records(spark, rows)).first()
    for parts in (1, 3, 17):
        split = records(spark, [(s, s % parts, i, a) for s, _, i, a in rows])
        merged = S.finish(S.merge_partials(S.partial_summary(split, ["batch_id"]))).first()
        assert merged == whole
    exact = sum(Decimal(repr(a)) for *_, a in rows)
    assert whole.sum_amount == float(exact)


def test_attach_row_adds_single_row_columns(spark):
    recs = records(spark)
    out = S.attach_row(S.ranked_top(recs, 2, ["seq"]), S.summarize(recs), ["cnt", "max_amount"]).collect()
    assert [(r.rank, r.cnt, r.max_amount) for r in sorted(out)] == [(1, 9, 50.05), (2, 9, 50.05)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["ID_a", "ID_b", "ID_A", ""]),
                          st.decimals(min_value=-300, max_value=300, places=2, allow_nan=False)),
                min_size=0, max_size=40),
       st.integers(1, 6))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    data = [(i, b, ident, float(a)) for i, (b, ident, a) in enumerate(rows)]
    whole = records(spark, data)
    split = whole.repartition(parts)
    assert S.summarize(split).first() == S.summarize(whole).first()
    assert S.ranked_top(split, 5, ["seq"]).collect() == S.ranked_top(whole, 5, ["seq"]).collect()


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.decimals(min_value=0, max_value=99, places=2)), max_size=30))
def test_partition_top_equals_summary_when_groups_are_small(spark, rows):
    per_batch = {}
    data = []
    for seq, (batch, amount) in enumerate(rows):
        if per_batch.get(batch, 0) < 5:
            per_batch[batch] = per_batch.get(batch, 0) + 1
            data.append((seq, batch, "ID_x", float(amount)))
    recs = records(spark, data)
    top = S.top_per_group(recs, ["batch_id"], 5, ["seq"])
    assert top.count() == len(data)
    assert S.summarize(top.select("amount")).first() == S.summarize(recs.select("amount")).first()


def test_amounts_beyond_the_exact_range_are_summed(spark):
    from tallyline.operators.summary import summarize
    for amounts in ([1e25, 1.5], [9e19, 9e19], [1e-20], [1e-20, 1.0]):
        row = summarize(spark.createDataFrame([(a,) for a in amounts], "amount double")).first()
        assert row.sum_amount == sum(amounts) and row.avg_amount == sum(amounts) / len(amounts)


def test_huge_amounts_are_printed():
    from tallyline.functions.formatting import format_two_decimals
    assert format_two_decimals(1e30) == "1" + "0" * 30 + ".00"


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_each_amount_is_converted_to_its_exact_decimal_once(spark, groups):
    amounts = [0.1, 0.2, 0.2, None, 1e-19]
    recs = spark.createDataFrame([("x", a) for a in amounts[:4]] + [("y", amounts[4])], "g string, amount double")
    partial = S.partial_summary(recs, groups)
    assert partial._jdf.queryExecution().optimizedPlan().toString().lower().count("try_cast") == 1
    sums = {r["cnt"]: r["sum_exact"] for r in partial.collect()}
    assert sums == ({3: Decimal("0.5"), 1: None} if groups else {4: None})  # 1e-19 has no exact form
