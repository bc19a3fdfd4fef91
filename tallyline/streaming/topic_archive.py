"""Archive a topic message by message, to replay or backfill the running jobs later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.messages import subscribed
from tallyline.streaming.common import apply_trigger, first_deliveries, start_query

ARCHIVE_SCHEMA = ("partition int, offset bigint, key binary, value binary, timestamp timestamp, timestampType int, "
                  "day date")


def start_topic_archive(messages: DataFrame, folder: str, checkpoint: str, topic: str = "test",
                        trigger: str | None = None, dedupe: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Add every message of ``topic`` unchanged to a Parquet table by ``day``, the UTC date of its timestamp.

    Spark's file sink records the files of each batch, so a restart or a
    replayed batch adds nothing twice.  ``dedupe`` removes redelivered copies
    with exact state; jobs that read Kafka directly may turn it off.
    """
    rows = subscribed(messages, topic)
    if dedupe:
        # As plain numbers, timestamps pass through Python unchanged in every time zone.
        rows = first_deliveries(rows.withColumn("timestamp", F.unix_micros("timestamp")))
        rows = rows.withColumn("timestamp", F.timestamp_micros("timestamp"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    rows = rows.select("partition", "offset", "key", "value", "timestamp", "timestampType", day.alias("day"))
    writer = (rows.writeStream.format("parquet").partitionBy("day").option("path", folder)
              .option("checkpointLocation", checkpoint))
    return start_query(apply_trigger(writer, trigger), messages.sparkSession, state_partitions)


def read_topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(folder)
