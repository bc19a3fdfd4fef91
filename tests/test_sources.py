"""Text folders, message decoding of landed topics and the record generator."""

import os

from tallyline.functions.records import parse_lines
from tallyline.sources.generator import generate_record_lines, generate_records

# Lines made up for the test: blanks, spaces, tabs, non-ASCII, a line with a comma and a repeat.
LINES = ["first line", "", "   ", "\ttabbed\t", "naïve café 東京", "a,b", "first line", " lead", "trail  "]


def test_generator_is_deterministic_and_partition_free(spark):
    a = generate_record_lines(spark, 1000, seed=42, num_partitions=1).orderBy("seq").collect()
    b = generate_record_lines(spark, 1000, seed=42, num_partitions=7).orderBy("seq").collect()
    assert a == b
    assert [r.line for r in a[:2]] == ["ID_a91867,199.14", "ID_590dd1,172.09"]
    assert all(r.line.startswith("ID_") and len(r.line.split(",")[0]) == 9 for r in a)
    assert generate_record_lines(spark, 0).count() == 0 and generate_record_lines(spark, -3).count() == 0


def test_generated_lines_match_the_landed_files(spark, small_tables):
    found = generate_records(spark, small_tables).cache()
    rows = spark.read.parquet(f"{small_tables}/amount_files.parquet").count()
    assert [r.seq for r in found.orderBy("seq").collect()] == list(range(rows))
    assert parse_lines(found, "line").where("error is not null or amount not between 0 and 255.15").isEmpty()
    assert generate_records(spark, small_tables, seed=7, count=50).join(found, ["seq", "line"]).count() < 5


class Reader:
    """Stands in for a session and its stream reader: notes the options and opens no connection."""

    def __init__(self, spark):
        self.spark, self.options, self.readStream = spark, {}, self

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.spark.createDataFrame([("a line",)], "value string")
