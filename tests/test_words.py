"""Word tokens, totals, ranks, reports and hash payloads."""

from pyspark.sql import functions as F

from tallyline.operators import words as W


def lines(spark, rows):
    return spark.createDataFrame([(b, x) for b, x in rows], "batch_id int, line string")


BATCHES = [(0, "a b a"), (0, "b c"), (1, "c c d"), (2, "a")]


def as_dict(df):
    return {r.word: r.cnt for r in df.collect()}


def test_totals_and_ranks(spark):
    totals = W.word_totals(lines(spark, BATCHES))
    assert as_dict(totals) == {"a": 3, "b": 2, "c": 3, "d": 1}
    ranked = [(r.rank, r.word, r.cnt, r.line) for r in W.ranked_totals(totals).orderBy("rank").collect()]
    assert ranked == [(1, "a", 3, "(a,3)"), (2, "c", 3, "(c,3)"), (3, "b", 2, "(b,2)"), (4, "d", 1, "(d,1)")]


def test_per_batch_counts(spark):
    per_batch = W.word_totals(lines(spark, BATCHES), group_cols=["batch_id"])
    got = sorted((r.batch_id, r.word, r.cnt) for r in per_batch.collect())
    assert got == [(0, "a", 2), (0, "b", 2), (0, "c", 1), (1, "c", 2), (1, "d", 1), (2, "a", 1)]


def test_empty_and_blank_lines(spark):
    df = lines(spark, [(0, ""), (0, "   "), (0, " x  y  "), (0, "x\ty")])
    got = [(r.pos, r.word) for r in W.tokenize(df).collect()]
    assert got == [(0, ""), (0, ""), (1, "x"), (2, ""), (3, "y"), (0, "x\ty")]


def test_ranked_totals_match_sorted_order_across_partitions(spark):
    # Many words with tied counts, spread over many partitions.
    rows = [(0, " ".join(f"w{i % 97}" for i in range(j, j + 40))) for j in range(300)]
    totals = W.word_totals(lines(spark, rows).repartition(7))
    ranked = [(r.rank, r.word, r.cnt) for r in W.ranked_totals(totals).orderBy("rank").collect()]
    expected = sorted(as_dict(totals).items(), key=lambda kv: (-kv[1], kv[0].encode()))
    assert ranked == [(i + 1, w, c) for i, (w, c) in enumerate(expected)]


def test_top_words_and_report(spark):
    totals = W.word_totals(lines(spark, BATCHES))
    assert [(r.rank, r.word) for r in W.top_words(totals, 2).orderBy("rank").collect()] == [(1, "a"), (2, "c")]
    report = [r.line for r in W.word_report(totals, "job").orderBy("line_no").collect()]
    assert report == ["-" * 50 + "job", "(a,3)", "(c,3)", "(b,2)", "(d,1)"]


def test_merge_totals_adds_shared_words(spark):
    a = spark.createDataFrame([("a", 2), ("b", 1)], "word string, cnt bigint")
    b = spark.createDataFrame([("b", 5), ("", 1)], "word string, cnt bigint")
    assert as_dict(W.merge_totals(a, b)) == {"a": 2, "b": 6, "": 1}


def test_totals_from_hash_ignores_dirty_values(spark):
    snap = spark.createDataFrame([
        ("words:count", "a", "3"), ("words:count", "b", "n/a"), ("words:count", "c", ""),
        ("words:count", "d", "-"), ("words:count", "e", "1.5"), ("words:count", "f", "5000000000"),
        ("words:count:bak", "a", "9"), ("words:count", "", "4"), ("words:count", "g", "-2")],
        "key string, field string, value string")
    assert as_dict(W.totals_from_hash(snap)) == {"a": 3, "f": 5000000000, "": 4}


def test_hash_payload_and_overlay(spark):
    totals = spark.createDataFrame([("a", 3), ("Ba", 1)], "word string, cnt bigint")
    payload = W.hash_payload(totals)
    snap = spark.createDataFrame([("words:count", "a", "1"), ("words:count", "z", "x"), ("other", "a", "7")],
                                 "key string, field string, value string")
    got = sorted(tuple(r) for r in W.overlay_hash(snap, payload).collect())
    assert got == [("other", "a", "7"), ("words:count", "Ba", "1"), ("words:count", "a", "3"),
                   ("words:count", "z", "x")]


def test_view_registration_replaces(spark):
    totals = spark.createDataFrame([("a", 3)], "word string, cnt bigint")
    W.publish_view(totals, "t_view", ("w", "n"))
    W.publish_view(totals.withColumn("cnt", F.lit(4)), "t_view", ("w", "n"))
    assert [tuple(r) for r in W.select_view(spark, "t_view", ("w", "n")).collect()] == [("a", 4)]
    other = spark.newSession()
    assert other.table("global_temp.t_view").count() == 1
