"""Synthetic ``id,amount`` record lines at any scale.

Lines look like ``ID_<6 hex>,<0-255>.<00-15>``: 16,777,216 possible ids and
4,096 possible amounts, so ties are common.  Every part comes from an MD5 of
``"<seed>:<row>"``, so the output depends only on the seed and the row number,
never on how rows are split into partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.tables import amount_files


def generate_record_lines(spark: SparkSession, count: int, seed: int = 42,
                          num_partitions: int | None = None) -> DataFrame:
    """``count`` generated lines as ``seq, line`` (nothing when ``count <= 0``)."""
    n = max(int(count), 0)
    rows = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(0, n)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    ident = F.substring(digest, 1, 6)
    whole = F.conv(F.substring(digest, 7, 2), 16, 10).cast("int")
    cents = F.conv(F.substring(digest, 9, 1), 16, 10).cast("int")
    line = F.format_string("ID_%s,%d.%02d", ident, whole, cents)
    return rows.select(F.col("id").alias("seq"), line.alias("line"))


def generate_records(spark: SparkSession, tables_dir: str, seed: int = 42, count: int | None = None) -> DataFrame:
    """Lines to load-test the amount jobs with, by default as many as the landed amount files hold."""
    return generate_record_lines(spark, amount_files(spark, tables_dir).count() if count is None else count, seed)


def write_record_lines(lines: DataFrame, folder: str) -> None:
    """Write generated lines as text files (one per partition), in ``seq`` order within each."""
    lines.sortWithinPartitions("seq").select("line").write.mode("overwrite").text(folder)
