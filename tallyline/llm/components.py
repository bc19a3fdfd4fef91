"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.storage import stored


def _to_smallest(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them (the node included).

    ``only_larger`` does so with the neighbours above the node, else with the
    node itself and those below it.
    """
    if only_larger:
        pairs = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Stored, so that Spark knows its size and can split the links of a node that has very many.
    least = stored(pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "smallest")
    linked = pairs.join(least, "a")
    if only_larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b")))
    return linked.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` of every node in ``links`` (``a, b``): root is the smallest node that can be reached.

    Turns links towards ever smaller neighbours until each component is a star
    around its root; the rounds grow with the logarithm of the longest chain.
    Links of a node with itself or with null are ignored.
    """
    pairs = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
                   "links")
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
        state = now
        pairs = stored(_to_smallest(_to_smallest(pairs, only_larger=True), only_larger=False), "links")
