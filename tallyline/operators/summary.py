"""Amount summaries: maximum, minimum, sum, count, average and the top records.

A summary is kept in *partial* form so that partials of any split of the
records (tasks, files, Kafka partitions, micro-batches) merge into the summary
of the whole:

``max_amount, min_amount`` doubles, ``sum_exact`` the exact decimal sum of the
amounts' texts (null when some amount has no exact form or the sum overflows),
``sum_double`` the double sum and ``cnt`` the record count.

``finish`` turns a partial into the published columns
``max_amount, min_amount, sum_amount, cnt, avg_amount``; with no records the
maximum, minimum and average are null, the sum 0 and the count 0.

Top records are ordered by amount descending, then by an arrival order given
as columns; ids are neither grouped nor de-duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.formatting import EXACT_TYPE, exact_decimal, with_exact_decimal

PARTIAL_COLUMNS = ["max_amount", "min_amount", "sum_exact", "sum_double", "cnt"]
SUMMARY_COLUMNS = ["max_amount", "min_amount", "sum_amount", "cnt", "avg_amount"]


def partial_aggregates(amount: str = "amount", exact: Column | None = None) -> list[Column]:
    """Aggregate expressions producing the partial columns from records.

    ``exact`` is the amount's ``exact_decimal``, if the records have it as a column.
    """
    exact = exact_decimal(amount) if exact is None else exact
    n = F.count(amount)
    sum_exact = F.when(n == F.lit(0), F.lit(0).cast(EXACT_TYPE)).when(
        F.count(exact) == n, F.try_sum(exact))
    return [
        F.max(amount).alias("max_amount"),
        F.min(amount).alias("min_amount"),
        sum_exact.cast(EXACT_TYPE).alias("sum_exact"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("sum_double"),
        n.alias("cnt"),
    ]


def merge_aggregates() -> list[Column]:
    """Aggregate expressions merging partial rows into one partial."""
    sum_exact = F.when(F.count("sum_exact") == F.count(F.lit(1)), F.try_sum("sum_exact"))
    return [
        F.max("max_amount").alias("max_amount"),
        F.min("min_amount").alias("min_amount"),
        sum_exact.cast(EXACT_TYPE).alias("sum_exact"),
        F.coalesce(F.sum("sum_double"), F.lit(0.0)).alias("sum_double"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("cnt"),
    ]


def partial_summary(records: DataFrame, group_cols: Sequence[str] = (), amount: str = "amount") -> DataFrame:
    """Partial summary of records, per group or overall (one row even if empty)."""
    records = with_exact_decimal(records, amount, "_exact")
    return records.groupBy(*group_cols).agg(*partial_aggregates(amount, F.col("_exact")))


def merge_partials(partials: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge partial rows: max of maxima, min of minima, sums of sums and counts."""
    if group_cols:
        return partials.groupBy(*group_cols).agg(*merge_aggregates())
    return partials.agg(*merge_aggregates())


def exact_average(sum_exact: Column, cnt: Column) -> Column:
    """The exact decimal average, or null without records or an exact sum."""
    return F.when(cnt > F.lit(0), F.try_divide(sum_exact, cnt.cast("decimal(20,0)")))


def finish_columns() -> list[Column]:
    """Published summary columns computed from partial columns."""
    cnt = F.col("cnt")
    sum_amount = F.when(cnt > F.lit(0), F.coalesce(F.col("sum_exact").cast("double"), F.col("sum_double")))
    avg = F.coalesce(exact_average(F.col("sum_exact"), cnt).cast("double"),
                     F.try_divide(F.col("sum_double"), cnt))
    return [
        F.col("max_amount"),
        F.col("min_amount"),
        F.coalesce(sum_amount, F.lit(0.0)).alias("sum_amount"),
        cnt.cast("bigint").alias("cnt"),
        F.when(cnt > F.lit(0), avg).alias("avg_amount"),
    ]


def finish(partials: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return partials.select(*keep, *finish_columns())


def summarize(records: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Published summary of records: one row, or one row per group.

    Null amounts (malformed lines) are skipped; a group without any amount
    has no row.
    """
    partial = partial_summary(records, group_cols)
    if group_cols:
        partial = partial.where(F.col("cnt") > F.lit(0))
    return finish(partial, keep=group_cols)


def rank_bounded(top: DataFrame, order: Sequence[Column], columns: Sequence[str],
                 rank_type: str = "int") -> DataFrame:
    """Number the rows of an already limited frame (a few rows) 1..n in ``order``.

    The rows are gathered into one sorted array and exploded with their
    positions: one small aggregate instead of a window without partitions.
    ``order`` must be ascending column expressions (negate to sort descending).
    """
    keys = [e.alias(f"_k{i}") for i, e in enumerate(order)]
    values = [F.col(c).alias(f"_v{i}") for i, c in enumerate(columns)]
    packed = top.agg(F.array_sort(F.collect_list(F.struct(*keys, *values))).alias("_rows"))
    exploded = packed.select(F.posexplode("_rows").alias("_pos", "_row"))
    return exploded.select((F.col("_pos") + 1).cast(rank_type).alias("rank"),
                           *[F.col("_row")[f"_v{i}"].alias(c) for i, c in enumerate(columns)])


def ranked_top(records: DataFrame, k: int, arrival: Sequence[str],
               columns: Sequence[str] = ("id", "amount")) -> DataFrame:
    """The ``k`` largest records with ``rank`` 1..k; ties go to the earlier arrival.

    Plans as ``TakeOrderedAndProject``: each task keeps its own k best rows and
    only those reach the final merge.
    """
    order = [F.col("amount").desc()] + [F.col(c).asc() for c in arrival]
    top = records.select(*columns, *[c for c in arrival if c not in columns]).orderBy(*order).limit(k)
    # Malformed lines (null amounts) sort last and are dropped after the limit.
    top = top.where(F.col("amount").isNotNull())
    return rank_bounded(top, [-F.col("amount")] + [F.col(c) for c in arrival], columns)


def top_per_group(records: DataFrame, group_cols: Sequence[str], k: int, arrival: Sequence[str]) -> DataFrame:
    """The ``k`` largest records of every group, with ``rank`` within the group.

    The rank filter lets Spark insert a partial window-group limit before the
    shuffle, so a huge group sends at most k rows per task.
    """
    order = [F.col("amount").desc()] + [F.col(c).asc() for c in arrival]
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = records.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(k))
    # Malformed lines (null amounts) sort last and are dropped after ranking.
    return ranked.where(F.col("amount").isNotNull())


def attach_row(rows: DataFrame, single_row: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append the columns of a one-row frame to every row of ``rows``.

    The row is read as one scalar subquery returning a struct, so no join is
    planned.
    """
    packed = single_row.select(F.struct(*columns).alias("_row")).scalar()
    return rows.withColumn("_row", packed).select(*rows.columns, *[F.col("_row")[c].alias(c) for c in columns])
