"""Continuous line filter: keep the lines holding a literal needle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.text import contains_literal
from tallyline.sinks.console import print_lines
from tallyline.streaming.common import apply_trigger, start_query


def start_line_filter(lines: DataFrame, checkpoint: str, needle: str = "Spark", output: str | None = None,
                      keep: tuple[str, ...] = ("partition", "offset"), trigger: str | None = None,
                      out=None, state_partitions: int | None = None) -> StreamingQuery:
    """Print the matching lines of every batch and keep them in ``output/batch_id=N``."""
    matches = lines.where(contains_literal("line", needle)).select(*keep, "line")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if output:
                batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")
            print_lines(batch, order_cols=keep or ("line",), out=out)
        finally:
            batch.unpersist()

    writer = matches.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return start_query(apply_trigger(writer, trigger), lines.sparkSession, state_partitions)
