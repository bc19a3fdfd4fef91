"""Amount summary jobs over landed ``id,amount`` files and the amount topic.

Records come from ``amount_files`` (arrival order ``modified_at, path,
line_no``; each file is one batch) or from ``amount_messages`` (topic
``test``, each message once, arrival order ``partition, offset``).  Malformed
lines are left out of every summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.formatting import two_decimals, two_decimals_exact
from tallyline.operators import summary as S
from tallyline.operators.messages import file_records, message_records
from tallyline.operators.ranking import prefix_merge, with_row_number
from tallyline.plans.oracle_sql import AMOUNT_FILE_RECORDS_CTE
from tallyline.sources import snapshots
from tallyline.sources.tables import amount_files, amount_messages, list_snapshot

FILE_ARRIVAL = ["modified_at", "path", "line_no"]
MESSAGE_ARRIVAL = ["partition", "offset"]
TOP_K = 5


def _file_recs(spark, tables_dir):
    return file_records(amount_files(spark, tables_dir))


def _message_recs(spark, tables_dir):
    return message_records(amount_messages(spark, tables_dir))


# ---------------------------------------------------------------- summaries

def amount_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Max, min, sum, count and average of all valid amounts in the landed files."""
    return S.summarize(_file_recs(spark, tables_dir))


AMOUNT_SUMMARY_SQL = "WITH " + AMOUNT_FILE_RECORDS_CTE + """
SELECT max(amount) AS max_amount, min(amount) AS min_amount,
       coalesce(sum(amount), 0) AS sum_amount, count(amount) AS cnt,
       sum(amount) / nullif(count(amount), 0) AS avg_amount
FROM valid_file_records"""


def amount_summary_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's summary merged from one partial summary per Kafka partition."""
    partials = S.partial_summary(_message_recs(spark, tables_dir), ["partition"])
    return S.finish(S.merge_partials(partials))


def amount_summary_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of the amounts of each record id (exact, case-sensitive ids).

    A hot id is reduced by the map-side partial aggregate in every task.
    """
    return S.summarize(_message_recs(spark, tables_dir), ["id"])


def amount_summary_partition_top(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The summary the original job really reported.

    Max and min over all records, but sum, count and average over only the
    ``k`` largest records of each file (one file = one batch partition).
    """
    recs = _file_recs(spark, tables_dir)
    everything = recs.select(F.col("amount").alias("m"), F.lit(None).cast("double").alias("s"))
    top = S.top_per_group(recs, ["path"], k, ["line_no"]).select(
        F.lit(None).cast("double").alias("m"), F.col("amount").alias("s"))
    both = everything.unionByName(top).select(F.col("m"), F.col("s").alias("amount"))
    partial = both.agg(F.max("m").alias("max_amount"), F.min("m").alias("min_amount"),
                       *[c for c in S.partial_aggregates("amount")[2:]])
    return S.finish(partial)


AMOUNT_SUMMARY_PARTITION_TOP_SQL = "WITH " + AMOUNT_FILE_RECORDS_CTE + """,
ranked AS (
  SELECT amount, row_number() OVER (PARTITION BY path ORDER BY amount DESC, line_no) AS rn
  FROM valid_file_records
)
SELECT (SELECT max(amount) FROM valid_file_records) AS max_amount,
       (SELECT min(amount) FROM valid_file_records) AS min_amount,
       coalesce(sum(amount), 0) AS sum_amount, count(amount) AS cnt,
       sum(amount) / nullif(count(amount), 0) AS avg_amount
FROM ranked WHERE rn <= 5"""


# ------------------------------------------------------------------ top-k

def top_records(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest records of the topic; ties to the earlier (partition, offset)."""
    return S.ranked_top(_message_recs(spark, tables_dir), k, MESSAGE_ARRIVAL)


def amount_snapshot(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The topic's top ``k`` records, each row carrying the overall summary."""
    recs = _message_recs(spark, tables_dir)
    top = S.ranked_top(recs, k, MESSAGE_ARRIVAL)
    return S.attach_row(top, S.summarize(recs), S.SUMMARY_COLUMNS)


def top_records_merge(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Merge every file's top ``k`` into the overall top ``k``; earlier entries win ties."""
    per_file = S.top_per_group(_file_recs(spark, tables_dir), ["path"], k, ["line_no"])
    return S.ranked_top(per_file, k, FILE_ARRIVAL)


TOP_RECORDS_MERGE_SQL = "WITH " + AMOUNT_FILE_RECORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, modified_at, path, line_no) AS INTEGER) AS rank, id, amount
FROM valid_file_records
ORDER BY amount DESC, modified_at, path, line_no
LIMIT 5"""


# ------------------------------------------------------------------ per batch

def file_order(files: DataFrame) -> DataFrame:
    """Every file with its 1-based ``batch_no`` in arrival order (modified_at, path)."""
    distinct = files.select("path", "modified_at").distinct()
    return with_row_number(distinct, [F.col("modified_at").asc(), F.col("path").asc()], "batch_no")


def amount_summary_per_batch(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Each file's own summary and top ``k``, before merging with earlier files."""
    recs = _file_recs(spark, tables_dir)
    summary = S.summarize(recs, ["path"])
    top = S.top_per_group(recs, ["path"], k, ["line_no"]).select("path", "rank", "id", "amount")
    return top.join(summary, "path").select("path", "rank", "id", "amount", *S.SUMMARY_COLUMNS)


AMOUNT_SUMMARY_PER_BATCH_SQL = "WITH " + AMOUNT_FILE_RECORDS_CTE + """,
ranked AS (
  SELECT path, id, amount,
         CAST(row_number() OVER (PARTITION BY path ORDER BY amount DESC, line_no) AS INTEGER) AS rank
  FROM valid_file_records
), per_file AS (
  SELECT path, max(amount) AS max_amount, min(amount) AS min_amount, sum(amount) AS sum_amount,
         count(*) AS cnt, sum(amount) / count(*) AS avg_amount
  FROM valid_file_records GROUP BY path
)
SELECT r.path, r.rank, r.id, r.amount, p.max_amount, p.min_amount, p.sum_amount, p.cnt, p.avg_amount
FROM ranked r JOIN per_file p USING (path) WHERE r.rank <= 5"""


def merge_partial_struct(a: Column, b: Column) -> Column:
    return F.struct(
        F.greatest(a["max_amount"], b["max_amount"]).alias("max_amount"),
        F.least(a["min_amount"], b["min_amount"]).alias("min_amount"),
        F.try_add(a["sum_exact"], b["sum_exact"]).cast(S.EXACT_TYPE).alias("sum_exact"),
        (a["sum_double"] + b["sum_double"]).alias("sum_double"),
        (a["cnt"] + b["cnt"]).alias("cnt"),
    )


def amount_summary_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cumulative summary after each file, as a stream publishes it batch by batch.

    One partial per file (files without valid records included), numbered in
    arrival order, then a blocked prefix merge: no step holds more than one
    block of files.
    """
    recs = _file_recs(spark, tables_dir)
    per_file = S.partial_summary(recs, ["path", "modified_at"])
    numbered = with_row_number(per_file, [F.col("modified_at").asc(), F.col("path").asc()], "batch_no")
    items = numbered.select((F.col("batch_no") - 1).alias("seq"),
                            F.struct(*S.PARTIAL_COLUMNS).alias("value"))
    running = prefix_merge(items, "seq", "value", merge_partial_struct)
    out = numbered.select("path", "batch_no", (F.col("batch_no") - 1).alias("seq")).join(running, "seq")
    return out.select("path", "batch_no", *[F.col("prefix")[c].alias(c) for c in S.PARTIAL_COLUMNS]).select(
        "path", "batch_no", *S.finish_columns())


AMOUNT_SUMMARY_RUNNING_SQL = "WITH " + AMOUNT_FILE_RECORDS_CTE + """,
per_file AS (
  SELECT path, modified_at, max(amount) AS mx, min(amount) AS mn,
         coalesce(sum(amount), 0) AS sm, count(amount) AS n
  FROM file_records GROUP BY path, modified_at
), running AS (
  SELECT path, row_number() OVER w AS batch_no, max(mx) OVER w AS max_amount, min(mn) OVER w AS min_amount,
         sum(sm) OVER w AS sum_amount, sum(n) OVER w AS cnt
  FROM per_file
  WINDOW w AS (ORDER BY modified_at, path ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT path, batch_no, max_amount, min_amount, sum_amount, CAST(cnt AS BIGINT) AS cnt,
       sum_amount / nullif(cnt, 0) AS avg_amount
FROM running"""


def _top_entry(amount: Column, batch_no: Column, line_no: Column, ident: Column) -> Column:
    # Entries sort ascending by (-amount, batch_no, line_no): largest first, earlier first.
    return F.struct((-amount).alias("neg_amount"), batch_no.alias("batch_no"),
                    line_no.alias("line_no"), ident.alias("id"))


def merge_top(k: int):
    def merge(a: Column, b: Column) -> Column:
        return F.slice(F.array_sort(F.concat(a, b)), 1, k)
    return merge


def top_records_running(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The top ``k`` list as published after each file (files in arrival order).

    Each file contributes at most ``k`` candidates; the lists are merged along
    the file order with a blocked prefix merge.  A file without valid records
    repeats the previous list.
    """
    files = amount_files(spark, tables_dir)
    order = file_order(files)
    recs = file_records(files)
    per_file_top = S.top_per_group(recs, ["path"], k, ["line_no"]).join(order.select("path", "batch_no"), "path")
    lists = per_file_top.groupBy("path").agg(F.collect_list(
        _top_entry(F.col("amount"), F.col("batch_no"), F.col("line_no"), F.col("id"))).alias("entries"))
    items = order.join(lists, "path", "left").select(
        (F.col("batch_no") - 1).alias("seq"),
        F.coalesce(F.array_sort("entries"), F.array().cast(lists.schema["entries"].dataType)).alias("value"))
    running = prefix_merge(items, "seq", "value", merge_top(k))
    out = order.select("path", (F.col("batch_no") - 1).alias("seq")).join(running, "seq")
    exploded = out.select("path", F.posexplode("prefix").alias("pos", "e"))
    return exploded.select("path", (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.id").alias("id"),
                           (-F.col("e.neg_amount")).alias("amount"))


TOP_RECORDS_RUNNING_SQL = "WITH " + AMOUNT_FILE_RECORDS_CTE + """,
files AS (
  SELECT path, row_number() OVER (ORDER BY modified_at, path) AS batch_no
  FROM (SELECT DISTINCT path, modified_at FROM amount_files)
), recs AS (
  SELECT r.id, r.amount, r.line_no, f.batch_no FROM valid_file_records r JOIN files f USING (path)
), pairs AS (
  SELECT f.path, r.id, r.amount,
         row_number() OVER (PARTITION BY f.path ORDER BY r.amount DESC, r.batch_no, r.line_no) AS rank
  FROM files f JOIN recs r ON r.batch_no <= f.batch_no
)
SELECT path, CAST(rank AS INTEGER) AS rank, id, amount FROM pairs WHERE rank <= 5"""


# ----------------------------------------------------------- resume from lists

def amount_summary_resume_from_lists(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Continue the summary and top ``k`` stored in lists with the records of new files.

    Stored entries arrived before every new record and keep their list order;
    new records arrive in (modified_at, path, line_no) order.
    """
    lists = list_snapshot(spark, tables_dir)
    recs = _file_recs(spark, tables_dir)
    initial = snapshots.summary_from_lists(lists)
    merged = S.finish(S.merge_partials(initial.unionByName(S.partial_summary(recs))))
    old_top = snapshots.top_from_lists(lists).select(
        "id", "amount", F.lit(0).alias("src"), F.col("pos").cast("bigint").alias("pos"),
        F.lit(None).cast("timestamp").alias("modified_at"), F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("bigint").alias("line_no"))
    new_top = S.top_per_group(recs, ["path"], k, ["line_no"]).select(
        "id", "amount", F.lit(1).alias("src"), F.lit(None).cast("bigint").alias("pos"),
        "modified_at", "path", "line_no")
    top = S.ranked_top(old_top.unionByName(new_top), k, ["src", "pos", *FILE_ARRIVAL])
    return S.attach_row(top, merged, S.SUMMARY_COLUMNS)


AMOUNT_SUMMARY_RESUME_FROM_LISTS_SQL = "WITH " + AMOUNT_FILE_RECORDS_CTE + """,
stored AS (
  SELECT max(CASE WHEN pos = 0 THEN value END) AS mx_t, max(CASE WHEN pos = 1 THEN value END) AS mn_t,
         max(CASE WHEN pos = 2 THEN value END) AS sm_t, max(CASE WHEN pos = 3 THEN value END) AS n_t
  FROM list_snapshot WHERE key = 'poc:agg:value'
), initial AS (
  SELECT coalesce(TRY_CAST(n_t AS BIGINT), 0) AS n0,
         CASE WHEN coalesce(TRY_CAST(n_t AS BIGINT), 0) > 0 THEN TRY_CAST(mx_t AS DOUBLE) END AS mx0,
         CASE WHEN coalesce(TRY_CAST(n_t AS BIGINT), 0) > 0 THEN TRY_CAST(mn_t AS DOUBLE) END AS mn0,
         coalesce(TRY_CAST(sm_t AS DECIMAL(38,18)), 0) AS sm0
  FROM stored
), added AS (
  SELECT max(amount) AS mx1, min(amount) AS mn1, count(amount) AS n1,
         coalesce(sum(amount::VARCHAR::DECIMAL(38,18)), 0) AS sm1
  FROM valid_file_records
), merged AS (
  SELECT CASE WHEN mx0 IS NULL THEN mx1 WHEN mx1 IS NULL THEN mx0 ELSE greatest(mx0, mx1) END AS max_amount,
         CASE WHEN mn0 IS NULL THEN mn1 WHEN mn1 IS NULL THEN mn0 ELSE least(mn0, mn1) END AS min_amount,
         CAST(sm0 + sm1 AS DOUBLE) AS sum_amount, n0 + n1 AS cnt
  FROM initial, added
), candidates AS (
  SELECT n.value AS id, TRY_CAST(v.value AS DOUBLE) AS amount, 0 AS src, n.pos AS p,
         NULL::TIMESTAMP AS m, NULL::VARCHAR AS f, NULL::BIGINT AS l
  FROM list_snapshot n JOIN list_snapshot v ON n.pos = v.pos
  WHERE n.key = 'poc:top5:name' AND v.key = 'poc:top5:value' AND TRY_CAST(v.value AS DOUBLE) IS NOT NULL
  UNION ALL
  SELECT id, amount, 1, NULL, modified_at, path, line_no FROM valid_file_records
), top AS (
  SELECT id, amount, row_number() OVER (ORDER BY amount DESC, src, p, m, f, l) AS rank
  FROM candidates QUALIFY rank <= 5
)
SELECT CAST(rank AS INTEGER) AS rank, id, amount, max_amount, min_amount, sum_amount, CAST(cnt AS BIGINT) AS cnt,
       sum_amount / nullif(cnt, 0) AS avg_amount
FROM top, merged"""


# ------------------------------------------------------------------ reports

def summary_lines(summary_partial: DataFrame, top: DataFrame) -> DataFrame:
    """The console report as rows ``line_no, line`` (from 0).

    ``max:``, ``min:``, ``sum:``, ``cnt:``, ``avg:``, ``top5:`` and then one
    tab-indented ``id: amount`` line per top record, largest first.
    """
    cnt = F.col("cnt")
    avg_exact = S.exact_average(F.col("sum_exact"), cnt)
    sum_text = F.when(F.col("sum_exact").isNotNull(), two_decimals_exact("sum_exact")).otherwise(
        two_decimals("sum_double"))
    avg_text = F.when(cnt == 0, F.lit("null")).when(avg_exact.isNotNull(), two_decimals_exact(avg_exact)).otherwise(
        two_decimals(F.col("sum_double") / cnt))
    head = summary_partial.select(F.posexplode(F.array(
        F.concat(F.lit("max: "), two_decimals("max_amount")),
        F.concat(F.lit("min: "), two_decimals("min_amount")),
        F.concat(F.lit("sum: "), sum_text),
        F.concat(F.lit("cnt: "), cnt.cast("string")),
        F.concat(F.lit("avg: "), avg_text),
        F.lit("top5:"),
    )).alias("line_no", "line"))
    body = top.select((F.col("rank") + F.lit(5)).alias("line_no"),
                      F.concat(F.lit("\t"), F.col("id"), F.lit(": "), two_decimals("amount")).alias("line"))
    return head.unionByName(body).select(F.col("line_no").cast("int"), "line")


def summary_report(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Summary and top ``k`` of the landed lines as the numbered console report."""
    recs = _file_recs(spark, tables_dir)
    return summary_lines(S.partial_summary(recs), S.ranked_top(recs, k, FILE_ARRIVAL))


# Two decimals, half away from zero, from the shortest text of a double (DuckDB prints shortest).
_FMT = ("CASE WHEN {x} IS NULL THEN 'null' ELSE (CASE WHEN {x}::VARCHAR LIKE '-%' THEN '-' ELSE '' END) "
        "|| abs(round({x}::VARCHAR::DECIMAL(38,18), 2))::VARCHAR END")

SUMMARY_REPORT_SQL = "WITH " + AMOUNT_FILE_RECORDS_CTE + """,
s AS (
  SELECT max(amount) AS mx, min(amount) AS mn, count(amount) AS n,
         coalesce(sum(amount::VARCHAR::DECIMAL(38,18)), 0) AS sm
  FROM valid_file_records
), cents AS (
  SELECT *, CASE WHEN n > 0 THEN (abs(sm * 10000000000)::HUGEINT * 200 + n::HUGEINT * 10000000000)
                                 // (2 * n::HUGEINT * 10000000000) END AS avg_cents
  FROM s
), top AS (
  SELECT id, amount, row_number() OVER (ORDER BY amount DESC, modified_at, path, line_no) AS rk
  FROM valid_file_records QUALIFY rk <= 5
)
SELECT 0 AS line_no, 'max: ' || """ + _FMT.format(x="mx") + """ AS line FROM cents
UNION ALL SELECT 1, 'min: ' || """ + _FMT.format(x="mn") + """ FROM cents
UNION ALL SELECT 2, 'sum: ' || (CASE WHEN sm < 0 THEN '-' ELSE '' END) || abs(round(sm, 2))::VARCHAR FROM cents
UNION ALL SELECT 3, 'cnt: ' || n::VARCHAR FROM cents
UNION ALL SELECT 4, 'avg: ' || CASE WHEN n = 0 THEN 'null' ELSE (CASE WHEN sm < 0 THEN '-' ELSE '' END)
    || (avg_cents // 100)::VARCHAR || '.' || lpad((avg_cents % 100)::VARCHAR, 2, '0') END FROM cents
UNION ALL SELECT 5, 'top5:'
UNION ALL SELECT CAST(5 + rk AS INTEGER), chr(9) || id || ': ' || """ + _FMT.format(x="amount") + """ FROM top"""


def summary_value_rows(summary_partial: DataFrame) -> DataFrame:
    """``poc:agg:name`` and ``poc:agg:value`` list rows (``key, pos, value``)."""
    report = summary_lines(summary_partial, summary_partial.sparkSession.createDataFrame(
        [], "rank int, id string, amount double"))
    values = report.where(F.col("line_no") < 5).select(
        F.lit(snapshots.AGG_VALUE_KEY).alias("key"), F.col("line_no").alias("pos"),
        F.regexp_extract("line", r"^[a-z]+: (.*)$", 1).alias("value"))
    names = summary_partial.sparkSession.createDataFrame(
        [(snapshots.AGG_NAME_KEY, i, n) for i, n in enumerate(snapshots.SUMMARY_NAMES)],
        "key string, pos int, value string")
    return names.unionByName(values)


def top_value_rows(top: DataFrame) -> DataFrame:
    """``poc:top5:name`` and ``poc:top5:value`` list rows from ranked top records."""
    pos = (F.col("rank") - 1).cast("int").alias("pos")
    names = top.select(F.lit(snapshots.TOP_NAME_KEY).alias("key"), pos, F.col("id").alias("value"))
    values = top.select(F.lit(snapshots.TOP_VALUE_KEY).alias("key"), pos, two_decimals("amount").alias("value"))
    return names.unionByName(values)


def summary_list_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's summary as two aligned lists of names and formatted values."""
    return summary_value_rows(S.partial_summary(_message_recs(spark, tables_dir)))


def top_list_payload(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The topic's top ``k`` records as two aligned lists of ids and amounts."""
    return top_value_rows(S.ranked_top(_message_recs(spark, tables_dir), k, MESSAGE_ARRIVAL))
