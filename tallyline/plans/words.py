"""Word total jobs over landed text files and the text topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.decode import decode_utf8
from tallyline.functions.text import contains_literal
from tallyline.operators import words as W
from tallyline.operators.messages import decode_messages, subscribed
from tallyline.operators.ranking import with_row_number
from tallyline.session import materialize
from tallyline.sinks.console import print_lines
from tallyline.sources.tables import hash_snapshot, text_files, text_messages
from tallyline.sources.text_files import read_line_files

# Tokens in DuckDB: split at single spaces, trailing empty words dropped.
FILE_WORDS_CTE = r"""
file_words AS (
  SELECT path, line_no, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS word
  FROM (SELECT path, line_no,
               CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ' '), ' ') END AS parts
        FROM text_files)
)"""


def _topic_lines(spark, tables_dir, topic="test"):
    return decode_messages(text_messages(spark, tables_dir), topic)


def _topic_totals(spark, tables_dir):
    return W.word_totals(_topic_lines(spark, tables_dir))


def _file_totals(spark, tables_dir):
    return W.word_totals(text_files(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every landed line, with its 0-based position in the line."""
    return W.tokenize(text_files(spark, tables_dir), keep=["path", "line_no"])


TOKENIZE_SQL = "WITH " + FILE_WORDS_CTE + "\nSELECT path, line_no, pos, word FROM file_words"


def filter_text_folder(spark: SparkSession, folder: str, needle: str = "Spark", out=None) -> DataFrame:
    """Print and return the lines (``path, line_no, line``) of the text files in ``folder`` that hold ``needle``.

    The needle is a literal, case-sensitive substring.
    """
    matches = materialize(read_line_files(spark, folder).where(contains_literal("line", needle)).select(
        "path", "line_no", "line"))
    print_lines(matches, ["path", "line_no"], out)
    return matches


TEXT_FILE_LINE_FILTER_SQL = """
SELECT path, line_no, line FROM text_files WHERE strpos(line, 'Spark') > 0"""


def word_count_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word in each landed file (one file = one batch)."""
    return W.word_totals(text_files(spark, tables_dir), group_cols=["path"])


WORD_COUNT_PER_BATCH_SQL = "WITH " + FILE_WORDS_CTE + """
SELECT path, word, count(*) AS cnt FROM file_words GROUP BY path, word"""


def running_totals(per_batch: DataFrame, order: DataFrame, block: int = 256) -> DataFrame:
    """Running totals per word along the batch order, for the words of each batch.

    ``per_batch`` holds ``path, word, cnt``; ``order`` holds ``path,
    batch_no``.  The scan is split in blocks of ``block`` batches: a running
    sum inside each (word, block), plus the totals of the word's earlier
    blocks, so even a word present in every batch is spread over many tasks.
    """
    rows = per_batch.join(order.select("path", "batch_no"), "path")
    rows = rows.withColumn("_blk", F.floor((F.col("batch_no") - 1) / F.lit(block)).cast("bigint"))
    inside = Window.partitionBy("word", "_blk").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("_local", F.sum("cnt").over(inside))
    block_totals = rows.groupBy("word", "_blk").agg(F.sum("cnt").alias("_bt"))
    earlier = Window.partitionBy("word").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_totals.select("word", "_blk", F.coalesce(F.sum("_bt").over(earlier), F.lit(0)).alias("_carry"))
    out = local.join(carry, ["word", "_blk"])
    return out.select("path", "word", (F.col("_carry") + F.col("_local")).cast("bigint").alias("cnt"))


def word_count_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word totals after each file, for the words that file changed."""
    files = text_files(spark, tables_dir)
    distinct = files.select("path", "modified_at").distinct()
    order = with_row_number(distinct, [F.col("modified_at").asc(), F.col("path").asc()], "batch_no")
    per_batch = W.word_totals(files, group_cols=["path"])
    return running_totals(per_batch, order)


WORD_COUNT_RUNNING_SQL = "WITH " + FILE_WORDS_CTE + """,
files AS (SELECT DISTINCT path, modified_at FROM text_files),
per_batch AS (
  SELECT w.path, f.modified_at, w.word, count(*) AS cnt FROM file_words w JOIN files f USING (path)
  GROUP BY w.path, f.modified_at, w.word
)
SELECT path, word, CAST(sum(cnt) OVER (PARTITION BY word ORDER BY modified_at, path
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cnt
FROM per_batch"""


def word_count_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals of the landed files plus those of the topic, added per word."""
    return W.merge_totals(_file_totals(spark, tables_dir), _topic_totals(spark, tables_dir))


def word_totals_resume_from_hash(spark: SparkSession, tables_dir: str, hash_key: str = "words:count") -> DataFrame:
    """Totals left in the hash plus the totals of the topic's lines."""
    initial = W.totals_from_hash(hash_snapshot(spark, tables_dir), hash_key)
    return W.merge_totals(initial, _topic_totals(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words of the topic, ranked."""
    return W.top_words(_topic_totals(spark, tables_dir), k)


def word_report(spark: SparkSession, tables_dir: str, job_name: str = "word_count") -> DataFrame:
    """The console report of the landed files' totals as numbered lines."""
    return W.word_report(_file_totals(spark, tables_dir), job_name)


WORD_REPORT_SQL = "WITH " + FILE_WORDS_CTE + """,
totals AS (SELECT word, count(*) AS cnt FROM file_words GROUP BY word)
SELECT CAST(0 AS BIGINT) AS line_no, repeat('-', 50) || 'word_count' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY cnt DESC, word) AS line_no, '(' || word || ',' || cnt || ')' AS line
FROM totals"""


def word_hash_payload(spark: SparkSession, tables_dir: str, hash_key: str = "words:count") -> DataFrame:
    """The topic's totals as hash entries ``key, field, value``."""
    return W.hash_payload(_topic_totals(spark, tables_dir), hash_key)


def counts_view_select(spark: SparkSession, tables_dir: str, view_name: str = "word_totals",
                       column_names: Sequence[str] = ("word", "cnt")) -> DataFrame:
    """Publish the landed files' totals as an application-wide view and select from it."""
    W.publish_view(_file_totals(spark, tables_dir), view_name, column_names)
    return W.select_view(spark, view_name, column_names)


COUNTS_VIEW_SELECT_SQL = "WITH " + FILE_WORDS_CTE + """
SELECT word, count(*) AS cnt FROM file_words GROUP BY word"""


def distinct_word_count_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words of the topic (HyperLogLog++, relative error ``rsd``).

    Sketches are merged across tasks; no word list is shuffled or kept.  Copies
    of a message add no new word, so they are not removed first.
    """
    lines = subscribed(text_messages(spark, tables_dir)).where("value is not null").select(
        decode_utf8("value").alias("line"))
    words = W.tokenize(lines, with_pos=False)
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def heavy_hitter_words_approx(spark: SparkSession, tables_dir: str, phi: float = 0.001) -> DataFrame:
    """Words making up at least ``phi`` of all tokens, with their counts.

    Counts are exact (a partially aggregated word count), which meets any
    error bound; the token total is a scalar subquery over the same totals.
    """
    totals = _topic_totals(spark, tables_dir)
    tokens = totals.select(F.sum("cnt")).scalar()
    return totals.where(F.col("cnt") >= F.lit(phi) * tokens).select("word", "cnt")


def ranked_topic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All word totals of the topic with rank and report line."""
    return W.ranked_totals(_topic_totals(spark, tables_dir))


def ranked_file_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All word totals of the landed files with rank and report line."""
    return W.ranked_totals(_file_totals(spark, tables_dir))


RANKED_FILE_TOTALS_SQL = "WITH " + FILE_WORDS_CTE + """,
totals AS (SELECT word, count(*) AS cnt FROM file_words GROUP BY word)
SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rank, word, cnt, '(' || word || ',' || cnt || ')' AS line
FROM totals"""


def trending_words_per_hour(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` words of the topic whose count rose most from each UTC hour to the next, by producer time.

    Ties go to the word first in code point order; words that did not rise are left out.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)  # in every session time zone
    lines = subscribed(text_messages(spark, tables_dir)).where("value is not null").select(
        "partition", "offset", hour.alias("hour"), decode_utf8("value").alias("line"))
    lines = lines.distinct()
    counts = W.tokenize(lines, keep=["hour"], with_pos=False).groupBy("hour", "word").agg(F.count("*").alias("cnt"))
    # Each count stands for its own hour and, negatively, for the next one.
    after = F.col("hour") + F.expr("interval 1 hour")
    steps = counts.select("hour", "word", "cnt", F.lit(0).cast("bigint").alias("prev_cnt")).unionAll(
        counts.select(after, "word", F.lit(0).cast("bigint"), "cnt"))
    rises = steps.groupBy("hour", "word").agg(F.sum("cnt").alias("cnt"), F.sum("prev_cnt").alias("prev_cnt"))
    rises = rises.withColumn("rise", F.col("cnt") - F.col("prev_cnt")).where("rise > 0")
    order = Window.partitionBy("hour").orderBy(F.col("rise").desc(), "word")
    return rises.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "hour", "rank", "word", "cnt", "prev_cnt", "rise")


def word_hash_audit(spark: SparkSession, tables_dir: str, hash_key: str = "words:count") -> DataFrame:
    """Compare the totals stored under ``hash_key`` with a recount of the topic, word by word.

    ``status`` is ``missing`` (not stored), ``extra`` (stored but never seen), ``equal`` or ``differs``.
    """
    stored = hash_snapshot(spark, tables_dir).where(F.col("key") == hash_key).select(
        F.col("field").alias("word"), F.col("value").alias("stored"), F.lit(True).alias("kept"))
    both = stored.join(_topic_totals(spark, tables_dir), "word", "full")
    status = (F.when(F.col("kept").isNull(), "missing").when(F.col("cnt").isNull(), "extra")
              .when(F.col("stored") == F.col("cnt").cast("string"), "equal").otherwise("differs"))
    return both.select("word", "stored", F.coalesce("cnt", F.lit(0)).alias("counted"), status.alias("status"))

