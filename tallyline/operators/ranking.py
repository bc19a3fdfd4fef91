"""Ordered positions and running merges that stay distributed.

``with_row_number`` gives every row its 1-based position in a total order
without a single-partition window: the rows are range-partitioned and sorted,
each partition counts its rows, and a running offset over the (few) partition
counts turns local positions into global ones.

``prefix_merge`` computes, for a sequence of values numbered 0..n-1, the merge
of all values up to each one, for any associative merge written as column
expressions.  Values are cut into blocks of ``width``; each block is scanned
inside one array, block totals are scanned recursively, and each block's
carry is merged back.  No group ever holds more than ``width`` values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import materialize


def with_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (a total order).

    The sorted rows, tagged with their partition id and in-partition
    position, are written once to the session's checkpoint folder, so the
    tags are fixed and survive the loss of an executor.
    """
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = materialize(tagged, "sorted")
    # One row per partition of the sorted frame, a size known in advance: the
    # running offsets are computed on the driver and broadcast back.
    counts = sorted(tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0")).collect())
    rows, offset = [], 0
    for pid, n, first in counts:
        rows.append((pid, first, offset))
        offset += n
    offsets = df.sparkSession.createDataFrame(rows, "_pid int, _m0 bigint, _off bigint")
    joined = tagged.join(F.broadcast(offsets), "_pid")
    position = (F.col("_off") + (F.col("_mid") - F.col("_m0")) + F.lit(1)).cast("bigint")
    return joined.select(*df.columns, position.alias(name))


def prefix_merge(items: DataFrame, seq: str, value: str, merge: Callable[[Column, Column], Column],
                 width: int = 64) -> DataFrame:
    """Inclusive prefix merge of ``value`` along ``seq``, consecutive integers (0..n-1).

    Returns ``seq, prefix``.  ``merge(a, b)`` must be associative.  Runs one
    count per level to know when a single block is enough; the number of
    levels grows with log(n) / log(width).
    """
    items = items.select(F.col(seq).cast("bigint").alias("_seq"), F.col(value).alias("_val"))
    result = _prefix_merge(items, merge, width)
    return result.select(F.col("_seq").alias(seq), F.col("_prefix").alias("prefix"))


def _scan_block(vals: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """The merges up to each value of one sorted array of ``struct<_seq, _val>``, one merge per value."""
    return F.aggregate(F.slice(vals, 2, F.size(vals)), F.array(vals[0]["_val"]),
                       lambda done, y: F.concat(done, F.array(merge(F.element_at(done, -1), y["_val"]))))


def _fold_block(vals: Column, merge: Callable[[Column, Column], Column]) -> Column:
    return F.aggregate(F.slice(vals, 2, F.size(vals)), vals[0]["_val"], lambda acc, y: merge(acc, y["_val"]))


def _prefix_merge(items: DataFrame, merge, width: int) -> DataFrame:
    block = F.floor(F.col("_seq") / F.lit(width)).cast("bigint")
    blocks = (items.groupBy(block.alias("_blk"))
              .agg(F.array_sort(F.collect_list(F.struct("_seq", "_val"))).alias("_vals")))
    blocks = materialize(blocks, "blocks")
    # Values are numbered without gaps, so a place in a block gives the number.
    scanned = blocks.select("_blk", F.posexplode(_scan_block(F.col("_vals"), merge)).alias("_pos", "_prefix")).select(
        "_blk", (F.col("_blk") * width + F.col("_pos")).alias("_seq"), "_prefix")
    if blocks.count() <= 1:
        return scanned.select("_seq", "_prefix")
    totals = blocks.select(F.col("_blk").alias("_seq"), _fold_block(F.col("_vals"), merge).alias("_val"))
    carried = _prefix_merge(totals, merge, width)
    # The carry into block b is the merged total of blocks 0..b-1.
    carry = carried.select((F.col("_seq") + F.lit(1)).alias("_blk"), F.col("_prefix").alias("_carry"))
    joined = scanned.join(carry, "_blk", "left")
    prefix = F.when(F.col("_carry").isNull(), F.col("_prefix")).otherwise(merge(F.col("_carry"), F.col("_prefix")))
    return joined.select("_seq", prefix.alias("_prefix"))


def cumulative_by_blocks(df: DataFrame, order: str, sums: Sequence[str] = (), maxes: Sequence[str] = (),
                         mins: Sequence[str] = (), block: int = 4096, prefix: str = "cum_") -> DataFrame:
    """Add running sums, maxima and minima along the numeric column ``order``.

    Rows are cut into blocks of ``block`` consecutive ``order`` values: the
    running values inside a block come from a window partitioned by block, and
    each block's carry from a running window over the (few) block totals.
    Only the block totals (one row per block) meet in one partition.
    """
    named = [*sums, *maxes, *mins]
    if len(set(named)) != len(named):
        raise ValueError("a column may appear in only one of sums, maxes and mins")
    blk = F.floor(F.col(order) / F.lit(block)).cast("bigint")
    rows = df.withColumn("_blk", blk)
    inside = Window.partitionBy("_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.select(*df.columns, "_blk",
                        *[F.sum(c).over(inside).alias(f"_l_{c}") for c in sums],
                        *[F.max(c).over(inside).alias(f"_l_{c}") for c in maxes],
                        *[F.min(c).over(inside).alias(f"_l_{c}") for c in mins])
    totals = rows.groupBy("_blk").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums],
                                      *[F.max(c).alias(f"_t_{c}") for c in maxes],
                                      *[F.min(c).alias(f"_t_{c}") for c in mins])
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_blk", *[F.sum(f"_t_{c}").over(before).alias(f"_c_{c}") for c in sums],
                          *[F.max(f"_t_{c}").over(before).alias(f"_c_{c}") for c in maxes],
                          *[F.min(f"_t_{c}").over(before).alias(f"_c_{c}") for c in mins])
    joined = local.join(carry, "_blk")
    out = [F.col(c) for c in df.columns]
    out += [(F.coalesce(F.col(f"_c_{c}"), F.lit(0)) + F.col(f"_l_{c}")).alias(prefix + c) for c in sums]
    out += [F.greatest(F.col(f"_c_{c}"), F.col(f"_l_{c}")).alias(prefix + c) for c in maxes]
    out += [F.least(F.col(f"_c_{c}"), F.col(f"_l_{c}")).alias(prefix + c) for c in mins]
    return joined.select(*out)
