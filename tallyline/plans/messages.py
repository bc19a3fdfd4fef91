"""Decoding, parsing and validating the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.decode import decode_utf8, is_valid_utf8
from tallyline.functions.records import parse_lines
from tallyline.functions.text import is_blank_line, split_words
from tallyline.operators.messages import decode_messages, subscribed
from tallyline.plans.oracle_sql import AMOUNT_FILE_RECORDS_CTE
from tallyline.session import checkpoint_root
from tallyline.sources.tables import amount_files, amount_messages, text_messages


def message_decode(spark: SparkSession, tables_dir: str, topic: str = "test") -> DataFrame:
    """The amount topic's messages as text lines, each message once, tombstones skipped."""
    return decode_messages(amount_messages(spark, tables_dir), topic)


def record_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed ``id,amount`` line parsed, with an error class instead of failing."""
    return parse_lines(amount_files(spark, tables_dir), "line", keep=["path", "line_no"])


RECORD_PARSE_SQL = "WITH " + AMOUNT_FILE_RECORDS_CTE + """
SELECT path, line_no, id, amount, error FROM file_records"""


def classify_messages(messages: DataFrame, topic: str = "test") -> DataFrame:
    """Each distinct message of ``topic`` with its status.

    Status ``null_value`` for a tombstone, else the parse result: ``valid``,
    ``no_comma``, ``bad_amount`` or ``non_finite``.  Columns ``partition,
    offset, value, id, amount, status``; ``value`` is kept for bad messages
    only.  Messages are classified before copies are removed (copies are
    identical rows), so the shuffle carries raw bytes only for bad messages.
    """
    rows = subscribed(messages, topic).select("partition", "offset", "value")
    decoded = rows.select("partition", "offset", "value", decode_utf8("value").alias("line"))
    parsed = parse_lines(decoded, "line", keep=["partition", "offset", "value"])
    status = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .otherwise(F.coalesce(F.col("error"), F.lit("valid"))))
    classified = parsed.select("partition", "offset", "value", "id", "amount", status.alias("status"))
    return classified.select("partition", "offset",
                             F.when(F.col("status") != F.lit("valid"), F.col("value")).alias("value"),
                             "id", "amount", "status").distinct()


def validate_amount_messages(messages: DataFrame, output_dir: str, topic: str = "test") -> DataFrame:
    """Split the topic into clean records and a quarantine, and count per partition and status.

    Writes ``output_dir/records`` (``partition, offset, id, amount``) and
    ``output_dir/quarantine`` (``partition, offset, value, status``) as
    Parquet, replacing earlier outputs, so a rerun never duplicates.  The
    classification is written once and both outputs and the counts read it.
    """
    classified_path = f"{output_dir}/classified"
    rows = classify_messages(messages, topic)
    rows.write.mode("overwrite").partitionBy("status").parquet(classified_path)
    classified = messages.sparkSession.read.schema(rows.schema).parquet(classified_path)
    (classified.where(F.col("status") == "valid").select("partition", "offset", "id", "amount")
     .write.mode("overwrite").parquet(f"{output_dir}/records"))
    (classified.where(F.col("status") != "valid").select("partition", "offset", "value", "status")
     .write.mode("overwrite").parquet(f"{output_dir}/quarantine"))
    return classified.groupBy("partition", "status").agg(F.count(F.lit(1)).alias("cnt"))


def amount_messages_validate(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the amount topic; outputs go to ``output_dir``.

    By default that is one folder under the shared checkpoint folder, whose
    contents a rerun replaces.
    """
    output_dir = output_dir or f"{checkpoint_root(spark).rstrip('/')}/tallyline-amount-validate"
    return validate_amount_messages(amount_messages(spark, tables_dir), output_dir)


def text_messages_validate(spark: SparkSession, tables_dir: str, topic: str = "test") -> DataFrame:
    """Health of the text topic per partition.

    ``rows`` counts input rows, ``messages`` distinct offsets, ``copies`` the
    difference; the other counts are over distinct messages: tombstones,
    values that are not UTF-8, empty lines, lines of only spaces, and tokens.
    """
    rows = subscribed(text_messages(spark, tables_dir), topic).select("partition", "offset", "value")
    line = decode_utf8("value")
    # Every measure is computed per row before copies are removed: copies are
    # identical rows with identical measures, so only small numbers are shuffled.
    flags = rows.select(
        "partition", "offset",
        F.col("value").isNull().cast("int").alias("is_null"),
        (F.col("value").isNotNull() & ~is_valid_utf8("value")).cast("int").alias("invalid"),
        (line == F.lit("")).cast("int").alias("empty"),
        is_blank_line(line).cast("int").alias("blank"),
        F.when(F.col("value").isNotNull(), F.size(split_words(line))).otherwise(F.lit(0)).alias("tokens"))
    keys = ["partition", "offset", "is_null", "invalid", "empty", "blank", "tokens"]
    per_message = flags.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    out = per_message.groupBy("partition").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("messages"),
        total("is_null").alias("null_values"), total("invalid").alias("invalid_utf8"),
        total("empty").alias("empty_lines"), total("blank").alias("blank_lines"), total("tokens").alias("tokens"))
    return out.select("partition", "rows", "messages", (F.col("rows") - F.col("messages")).alias("copies"),
                      "null_values", "invalid_utf8", "empty_lines", "blank_lines", "tokens")
