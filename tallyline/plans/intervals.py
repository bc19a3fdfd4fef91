"""Reports as the running jobs publish them every five seconds of processing time.

The jobs republish their whole result at every trigger, also when no input
arrived.  Replayed from the topics, the processing clock is the arrival of
each message: its producer timestamp, but never earlier than a message before
it in the same Kafka partition (a late timestamp arrives when its offset does).
Each message then falls in one 5-second interval, and the report of an
interval covers everything that arrived up to its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.decode import decode_utf8
from tallyline.functions.text import split_words
from tallyline.functions.records import parse_lines
from tallyline.operators import summary as S
from tallyline.operators.messages import subscribed
from tallyline.operators.ranking import prefix_merge, with_row_number
from tallyline.plans.amounts import merge_partial_struct, merge_top
from tallyline.session import materialize
from tallyline.sources.tables import amount_messages, text_messages

INTERVAL_SECONDS = 5  # the original trigger interval


def arrival_times(messages: DataFrame, topic: str = "test", block: int = 4096) -> DataFrame:
    """Distinct messages of ``topic`` with ``arrival``: the running maximum of the producer
    timestamp along the offsets of each Kafka partition.

    The running maximum is computed per block of ``block`` offsets plus the
    maximum of the partition's earlier blocks, so a partition holding most of
    the topic is still spread over many tasks.
    """
    rows = subscribed(messages, topic).select("partition", "offset", "timestamp", "value").distinct()
    rows = rows.withColumn("_blk", F.floor(F.col("offset") / F.lit(block)).cast("bigint"))
    inside = Window.partitionBy("partition", "_blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("_local", F.max("timestamp").over(inside))
    block_max = rows.groupBy("partition", "_blk").agg(F.max("timestamp").alias("_bmax"))
    earlier = Window.partitionBy("partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select("partition", "_blk", F.max("_bmax").over(earlier).alias("_carry"))
    joined = local.join(carry, ["partition", "_blk"])
    return joined.select("partition", "offset", "value",
                         F.greatest("_local", "_carry").alias("arrival"))


def _interval(ts):
    return F.floor(F.unix_micros(ts) / F.lit(INTERVAL_SECONDS * 1_000_000)).cast("bigint")


def word_totals_per_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the running word count reports anew in each 5-second interval, from the first arrival to the last.

    One row per word that the interval's lines changed, with its total so far.
    An interval in which nothing changed has one row with ``repeated`` true and
    no word: the report before it was shown again.
    """
    arrived = arrival_times(text_messages(spark, tables_dir)).where("value is not null")
    lines = arrived.select(_interval(F.col("arrival")).alias("iv"), decode_utf8("value").alias("line"))
    counts = materialize(lines.select("iv", F.explode(split_words("line")).alias("word"))
                         .groupBy("iv", "word").agg(F.count("*").alias("cnt")))
    so_far = Window.partitionBy("word").orderBy("iv").rowsBetween(Window.unboundedPreceding, 0)
    totals = counts.select("iv", "word", F.sum("cnt").over(so_far).alias("total"), F.lit(False).alias("repeated"))
    bounds = counts.agg(F.min("iv"), F.max("iv")).first()
    if bounds[0] is not None:
        quiet = spark.range(bounds[0], bounds[1] + 1).withColumnRenamed("id", "iv").join(counts, "iv", "left_anti")
        totals = totals.unionByName(quiet.withColumn("repeated", F.lit(True)), allowMissingColumns=True)
    start = F.timestamp_micros(F.col("iv") * F.lit(INTERVAL_SECONDS * 1_000_000))
    return totals.select(start.alias("interval_start"), "word", "total", "repeated")


def amount_reports_per_interval(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The running amount summary and top ``k`` as shown at the end of each 5-second interval with arrivals.

    ``repeats`` counts the quiet intervals after it, which show the same report again.
    """
    arrived = arrival_times(amount_messages(spark, tables_dir)).select(
        _interval(F.col("arrival")).alias("iv"), "partition", "offset", decode_utf8("value").alias("line"))
    records = materialize(parse_lines(arrived, "line", keep=["iv", "partition", "offset"]).drop("error"))
    entry = F.struct((-F.col("amount")).alias("neg_amount"), "iv", "partition", "offset", "id")
    tops = S.top_per_group(records, ["iv"], k, ["partition", "offset"]).groupBy("iv").agg(
        F.collect_list(entry).alias("top"))
    none = F.array().cast(tops.schema["top"].dataType)
    own = S.partial_summary(records, ["iv"]).join(tops, "iv", "left").select(
        "iv", F.struct(F.struct(*S.PARTIAL_COLUMNS).alias("summary"),
                       F.coalesce(F.array_sort("top"), none).alias("top")).alias("value"))
    numbered = with_row_number(own, [F.col("iv").asc()], "seq").withColumn("seq", F.col("seq") - 1)

    def merge(a, b):
        return F.struct(merge_partial_struct(a["summary"], b["summary"]).alias("summary"),
                        merge_top(k)(a["top"], b["top"]).alias("top"))

    following = numbered.select((F.col("seq") - 1).alias("seq"), F.col("iv").alias("next_iv"))
    reports = numbered.select("seq", "iv").join(prefix_merge(numbered, "seq", "value", merge), "seq").join(
        following, "seq", "left")
    rows = reports.select("iv", F.coalesce(F.col("next_iv") - F.col("iv") - 1, F.lit(0)).alias("repeats"),
                          "prefix.summary.*", F.posexplode("prefix.top").alias("pos", "entry"))
    return rows.select(
        F.timestamp_micros(F.col("iv") * F.lit(INTERVAL_SECONDS * 1_000_000)).alias("interval_start"),
        (F.col("pos") + 1).cast("int").alias("rank"), F.col("entry.id").alias("id"),
        (-F.col("entry.neg_amount")).alias("amount"), *S.finish_columns(), "repeats")
