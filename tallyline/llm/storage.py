"""Intermediate tables and labelled samples shared by the text operators."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from types import ModuleType

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import ship_with_tasks, work_folder

BATCH_BYTES = 4_000_000


@contextmanager
def small_batches(spark: SparkSession, most_bytes: int = BATCH_BYTES) -> Iterator[None]:
    """Jobs that start inside exchange texts with Python in batches of about ``most_bytes``."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(most_bytes))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder under the shared checkpoint folder and read it back.

    Cuts the lineage, survives lost executors, and gives the planner the true
    size of the table, so that it broadcasts small ones and shuffles large ones.
    """
    spark, path = df.sparkSession, work_folder(df.sparkSession, purpose)
    with small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_digest() -> Column:
    """Tells rows with equal ids apart by their text."""
    return F.xxhash64("text")


def matching(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The rows of ``documents`` whose id and text digest are in ``keys`` (``left_semi``) or not (``left_anti``).

    ``keys`` has ``doc_id, digest``.  All columns come back, whatever their names.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_digest().alias("of_text"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("of_text") == F.col("digest"))
    return rows.join(keys.select("doc_id", "digest"), same, how).select("row.*")


def map_arrow(df: DataFrame, function, schema: str, most_bytes: int = BATCH_BYTES) -> DataFrame:
    """``mapInArrow`` with this package's functions sent along by value.

    Batches come in slices of about ``most_bytes`` (a longer row is a slice of
    its own), so that a task's memory doesn't grow with the length of the texts.
    """
    ship_with_tasks()

    def sliced(batches):
        for batch in batches:
            rows = max(1, int(batch.num_rows * most_bytes / max(most_bytes, batch.nbytes)))
            for k in range(0, batch.num_rows, rows):
                yield batch.slice(k, rows)
        pa.default_memory_pool().release_unused()  # the worker lives on after the task

    return df.mapInArrow(lambda batches: function(sliced(batches)), schema)


def kept_in_worker(build, definition):
    """``build(definition)``, built once in each Python worker process and found again by its later tasks.

    This package's functions reach workers by value, so its own modules can't hold
    the object.  A worker keeps the last object of each ``build``.
    """
    held = sys.modules.setdefault("tallyline_worker_objects", ModuleType("tallyline_worker_objects")).__dict__
    name = build.__qualname__
    if name not in held or held[name][0] != definition:
        held[name] = definition, build(definition)
    return held[name][1]


def slices_of_words(data: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """``data`` in slices of about ``size`` bytes that end at spaces, so that a very long text is split into few words at once."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end


def labelled_sample(documents: DataFrame, labels: DataFrame, columns: Sequence[str], rows: int,
                    nullable: Sequence[str] = ()) -> DataFrame:
    """At most ``rows`` documents that have all ``columns`` in ``labels``, chosen by a hash of their id.

    Returns ``doc_id, text``, these and the ``nullable`` label columns.  The chosen ids are
    bounded by ``rows`` and joined to the documents by broadcast.
    """
    chosen = (labels.select("doc_id", *columns, *nullable).dropna(subset=["doc_id", *columns]).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
