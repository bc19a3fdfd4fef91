"""Token files: a corpus as integer ids, compact, in document order, and fast to decode.

Ids are replaced by their frequency rank over the whole corpus, so that common
ids are small numbers.  A rank takes as many whole bytes as it needs (one to
four).  The number of bytes is not marked in the data: separate control bytes
hold it, two bits per rank, four ranks to a control byte, first rank in the
lowest bits.  A reader looks a control byte up in a table and gets four
lengths at once, so numpy decodes a block without a loop over its ids.

A folder of token files holds two Parquet tables, written by Spark's own
writer (a task that is run again leaves no second copy):

* ``ranks`` (``rank, id``): the code table, at most one row per vocabulary entry;
* ``blocks``: runs of whole documents in ascending order of ``doc_id`` (nulls
  first): ``part, start`` (place of the block: its partition, and the ids before it
  there), ``doc_ids``, ``sizes`` (ids per document), ``control``, ``data``.

Each document ends with the end id, so null and empty texts have one id.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.storage import kept_in_worker, map_arrow, small_batches, stored
from tallyline.llm.tokenizing import TextEncoder
from tallyline.session import work_folder
from tallyline.sources.tables import read_table

BLOCK_IDS = 1 << 18
#: Lengths of the four numbers behind each control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """``control, data`` of an array of numbers below 2**32."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    quads = np.pad(extra, (0, -len(extra) % 4)).reshape(-1, 4)
    return (quads << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack`` was given."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    first = np.cumsum(sizes) - sizes
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    out = np.zeros(count, np.uint32)
    for k in range(4):
        longer = sizes > k
        out[longer] |= raw[first[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def new_encoder(settings: tuple[str, int]) -> TextEncoder:
    return TextEncoder(*settings)


def encode_documents(documents: DataFrame, tokenizer_file: str, end_id: int, remembered: int = 200_000) -> DataFrame:
    """``doc_id, ids, counts``: the ids of each text and the end id, as little-endian bytes of fixed width.

    Each task adds one row with ``counts`` alone: how often it used each id.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches):
        encoder, total = kept_in_worker(new_encoder, (definition, remembered)), np.zeros(0, np.int64)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            ids = [encoder.encode(t).tobytes() + end for t in batch.column("text").to_pylist()]
            n = np.bincount(np.frombuffer(b"".join(ids), encoder.dtype), minlength=len(total))
            n[:len(total)] += total
            total = n
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.nulls(len(ids), COUNTS)],
                                             ["doc_id", "ids", "counts"])
        used = [{"id": k, "n": int(total[k])} for k in np.flatnonzero(total).tolist()]
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([used], COUNTS)],
                                         ["doc_id", "ids", "counts"])

    return map_arrow(documents.select("doc_id", "text"), encode,
                     "doc_id bigint, ids binary, counts array<struct<id: int, n: bigint>>")


COUNTS = pa.list_(pa.struct([("id", pa.int32()), ("n", pa.int64())]))


def id_width(tokenizer_file: str) -> np.dtype:
    with open(tokenizer_file, encoding="utf-8") as file:
        return TextEncoder(file.read()).dtype


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      remembered: int = 200_000) -> None:
    """Encode ``documents`` (``doc_id, text``) into a new ``folder``."""
    dtype = id_width(tokenizer_file)
    encoded = stored(encode_documents(documents, tokenizer_file, end_id, remembered), "ids")
    # One number per vocabulary entry at most, so the code table fits the driver and every task.
    counts = encoded.select(F.inline("counts")).groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts.sort(key=lambda r: (-r["n"], r["id"]))
    by_rank = [r["id"] for r in counts]
    ranks = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    spark = documents.sparkSession
    spark.createDataFrame(list(enumerate(by_rank)), "rank bigint, id bigint").coalesce(1).write.parquet(f"{folder}/ranks")

    def write(batches):
        part, start = TaskContext.get().partitionId(), 0
        names, waiting, held = [], [], 0

        def block():
            flat = np.concatenate(waiting)
            control, data = pack(ranks[flat])
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "doc_ids": names, "sizes": [len(w) for w in waiting],
                "control": control, "data": data}], BLOCK_SCHEMA)

        for batch in batches:
            for name, value in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                names.append(name)
                waiting.append(np.frombuffer(value.as_buffer(), dtype))
                held += len(waiting[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    names, waiting, start, held = [], [], start + held, 0
        if names:
            yield block()

    ordered = encoded.where("ids is not null").select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    blocks = map_arrow(ordered, write, "part int, start bigint, doc_ids array<bigint>, sizes array<bigint>, "
                                       "control binary, data binary")
    with small_batches(spark):
        blocks.write.parquet(f"{folder}/blocks")


BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                          ("sizes", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])


def read_token_files(spark: SparkSession, folder: str, describe, columns: str) -> DataFrame:
    """Decode every document and keep what ``describe(ids)`` returns of it.

    ``columns`` are the names and types of the tuple that ``describe`` gives.
    The result has ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and these columns.
    """
    by_rank = np.array([r["id"] for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()], np.uint32)
    fields = [c.split() for c in columns.split(", ")]

    def read(batches):
        for batch in batches:
            for block in batch.to_pylist():
                sizes = np.array(block["sizes"])
                ids = by_rank[unpack(block["control"], block["data"], int(sizes.sum()))]
                ends = np.cumsum(sizes)
                found = [describe(ids[e - n:e]) for e, n in zip(ends, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["part"]] * len(sizes), pa.int32()), pa.array(block["doc_ids"], pa.int64()),
                     pa.array(block["start"] + ends - sizes), pa.array(sizes), *map(pa.array, zip(*found, strict=True))],
                    ["part", "doc_id", "start", "n_tokens", *(name for name, _ in fields)])

    blocks = spark.read.parquet(f"{folder}/blocks")
    decoded = map_arrow(blocks, read, f"part int, doc_id bigint, start bigint, n_tokens bigint, {columns}")
    # One row per written partition: the ids in the partitions before it.
    sizes = blocks.groupBy("part").agg(
        F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return decoded.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", *(name for name, _ in fields))


def checksum(ids: np.ndarray) -> tuple[int]:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return (zlib.crc32(ids.astype("<u4").tobytes()),)


def tokenize_corpus(documents: DataFrame, tokenizer_file: str, end_id: int, remembered: int = 200_000) -> DataFrame:
    """Write ``documents`` to token files in the shared folder and return each document's place, size and checksum.

    A worker process keeps the ids of ``remembered`` pieces of text: more take memory and save time.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "token-files")
    write_token_files(documents, folder, tokenizer_file, end_id, remembered)
    return read_token_files(spark, folder, checksum, "ids_crc32 bigint")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the lower-casing word tokenizer of ``TOKENIZER_DIR``; id 2 ends a document."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenize_corpus(read_table(spark, tables_dir, "documents"), tokenizer_file, end_id=2, remembered=1_000_000)
