"""Word tokens and word totals.

Words are the tokens of ``split_words`` (single-space splitting with the JVM's
edge cases).  Totals are ``word, cnt`` rows, one per distinct word; they are
exact and never drop a word.  Counting is a hash aggregate with map-side
partial counts, so a word holding a large share of all tokens is reduced in
every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import split_words
from tallyline.operators.ranking import with_row_number
from tallyline.operators.summary import rank_bounded

BANNER = "-" * 50  # the report banner: fifty dashes, then the job name


def tokenize(lines: DataFrame, keep: Sequence[str] = (), line_col: str = "line",
             with_pos: bool = True) -> DataFrame:
    """One row per token: ``*keep, pos, word`` (``pos`` is 0-based within the line)."""
    words = split_words(line_col)
    if with_pos:
        return lines.select(*keep, F.posexplode(words).alias("pos", "word")).withColumn(
            "pos", F.col("pos").cast("int"))
    return lines.select(*keep, F.explode(words).alias("word"))


def word_totals(lines: DataFrame, line_col: str = "line", group_cols: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each distinct word (per group when ``group_cols`` given)."""
    words = tokenize(lines, keep=group_cols, line_col=line_col, with_pos=False)
    return words.groupBy(*group_cols, "word").agg(F.count(F.lit(1)).alias("cnt"))


def merge_totals(*totals: DataFrame) -> DataFrame:
    """Add the totals of shared words; a word absent from a table counts 0."""
    union = totals[0].select("word", "cnt")
    for other in totals[1:]:
        union = union.unionByName(other.select("word", "cnt"))
    return union.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def rank_order():
    """Rank order of totals: count descending, then word in code point order.

    Spark compares strings by their UTF-8 bytes, which is code point order.
    """
    return [F.col("cnt").desc(), F.col("word").asc()]


def ranked_totals(totals: DataFrame) -> DataFrame:
    """All totals with ``rank`` (1-based) and the report line ``(word,cnt)``."""
    ranked = with_row_number(totals.select("word", "cnt"), rank_order(), "rank")
    return ranked.select("rank", "word", "cnt", report_line().alias("line"))


def report_line():
    return F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("cnt").cast("string"), F.lit(")"))


def top_words(totals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words, ranked; a top-k sort, not a full one."""
    top = totals.select("word", "cnt").orderBy(*rank_order()).limit(k)
    return rank_bounded(top, [-F.col("cnt"), F.col("word")], ["word", "cnt"])


def word_report(totals: DataFrame, job_name: str = "word_count") -> DataFrame:
    """The console report as rows ``line_no, line``: banner, then ranked lines."""
    spark = totals.sparkSession
    banner = spark.createDataFrame([(0, BANNER + job_name)], "line_no bigint, line string")
    ranked = ranked_totals(totals).select(F.col("rank").alias("line_no"), "line")
    return banner.unionByName(ranked)


def hash_payload(totals: DataFrame, hash_key: str = "words:count") -> DataFrame:
    """Totals as hash entries ``key, field, value`` with the count as decimal text."""
    return totals.select(F.lit(hash_key).alias("key"), F.col("word").alias("field"),
                         F.col("cnt").cast("string").alias("value"))


def totals_from_hash(snapshot: DataFrame, hash_key: str = "words:count") -> DataFrame:
    """Word totals stored in a hash: fields whose value is ASCII digits, as BIGINT.

    Values that are not plain non-negative integers (``n/a``, ``-``, ``1.5``,
    the empty string) and other keys are ignored.
    """
    digits = F.col("value").rlike(r"^[0-9]+\z")
    return (snapshot.where((F.col("key") == F.lit(hash_key)) & digits)
            .select(F.col("field").alias("word"), F.col("value").try_cast("bigint").alias("cnt"))
            .where(F.col("cnt").isNotNull()))


def overlay_hash(snapshot: DataFrame, payload: DataFrame) -> DataFrame:
    """A hash after upserting ``payload``: written fields replace, the rest stays."""
    kept = snapshot.join(payload.select("key", "field"), ["key", "field"], "left_anti")
    return kept.select("key", "field", "value").unionByName(payload.select("key", "field", "value"))


def publish_view(totals: DataFrame, view_name: str = "word_totals",
                 column_names: Sequence[str] = ("word", "cnt")) -> str:
    """Register totals as a global (application-wide) view, replacing any old one."""
    totals.select("word", "cnt").toDF(*column_names).createOrReplaceGlobalTempView(view_name)
    return f"global_temp.{view_name}"


def select_view(spark, view_name: str = "word_totals",
                column_names: Sequence[str] = ("word", "cnt")) -> DataFrame:
    """Read named columns back from a global view."""
    return spark.table(f"global_temp.{view_name}").select(*column_names)
