"""Reading the input tables of a folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestampType int")
FILE_LINE_SCHEMA = "path string, line_no bigint, line string, modified_at timestamp"
HASH_SCHEMA = "key string, field string, value string"
LIST_SCHEMA = "key string, pos int, value string"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def amount_messages(spark, tables_dir):
    return read_table(spark, tables_dir, "amount_messages")


def text_messages(spark, tables_dir):
    return read_table(spark, tables_dir, "text_messages")


def text_files(spark, tables_dir):
    return read_table(spark, tables_dir, "text_files")


def amount_files(spark, tables_dir):
    return read_table(spark, tables_dir, "amount_files")


def hash_snapshot(spark, tables_dir):
    return read_table(spark, tables_dir, "hash_snapshot")


def list_snapshot(spark, tables_dir):
    return read_table(spark, tables_dir, "list_snapshot")
