"""Kafka-shaped message rows to lines and records.

A message row has the Kafka source's columns: ``key, value, topic, partition,
offset, timestamp, timestampType``.  A message is identified by
``(topic, partition, offset)``; redelivered copies repeat all columns and
count once.  Null values (tombstones) carry no line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.decode import decode_utf8
from tallyline.functions.records import parse_lines

MESSAGE_KEY = ["topic", "partition", "offset"]


def subscribed(messages: DataFrame, topic: str = "test") -> DataFrame:
    """Rows of one topic; the filter reaches the Parquet scan."""
    return messages.where(F.col("topic") == F.lit(topic))


def decode_messages(messages: DataFrame, topic: str = "test") -> DataFrame:
    """One line per distinct message of ``topic`` with a non-null value.

    Columns ``topic, partition, offset, line``.  The key, timestamp and
    timestamp type do not matter.  Redelivered copies are identical rows, so
    they are removed by a key-only hash aggregate over the decoded rows; the
    shuffle is keyed by ``(partition, offset)`` among others and so spreads
    evenly however hot a Kafka partition or a record id is.
    """
    lines = (subscribed(messages, topic)
             .where(F.col("value").isNotNull())
             .select("partition", "offset", decode_utf8("value").alias("line")))
    return lines.distinct().select(F.lit(topic).alias("topic"), "partition", "offset", "line")


def message_records(messages: DataFrame, topic: str = "test") -> DataFrame:
    """Parsed records of the distinct messages of ``topic``.

    Columns ``partition, offset, id, amount, error``; malformed lines keep a
    null ``id`` and ``amount``.  Lines are parsed before copies are removed,
    so the shuffle carries only parsed columns.  Malformed lines are not
    filtered out here: a filter would be pushed below the parse and evaluate
    it twice, while aggregates skip null amounts and the top-k operators drop
    them after ranking.
    """
    lines = (subscribed(messages, topic)
             .where(F.col("value").isNotNull())
             .select("partition", "offset", decode_utf8("value").alias("line")))
    return parse_lines(lines, "line", keep=["partition", "offset"]).distinct()


def file_records(files: DataFrame) -> DataFrame:
    """Parsed landed ``id,amount`` lines: ``path, line_no, modified_at, id, amount, error``.

    Malformed lines keep a null ``id`` and ``amount`` (see ``message_records``).
    """
    return parse_lines(files, "line", keep=["path", "line_no", "modified_at"])
