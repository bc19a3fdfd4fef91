"""Near-duplicates by SimHash fingerprints.

A fingerprint bit is 1 if more than half of the text's word shingles have it
in their hash.  Two documents are linked if their fingerprints differ in at
most ``distance`` bits; whatever links reach is one component.

Equal fingerprints become one row first, so copies are never paired.  The 64
bits are then cut into ``distance + 2`` blocks.  Close fingerprints agree in at
least two of these, whichever they are; those that share two blocks are joined
and their distance is counted.

Many slightly different copies of one text can crowd a pair of blocks.  Beyond
``CROWD`` members, and for distances up to 2, these are not paired: two
fingerprints differ in at most two bits exactly if some number is at most one
bit away from both, so each one meets the others at its 64 neighbours and
itself, where no more than 65 can meet.  The components are the same.

Words are split at ASCII white space, and A-Z are lower-cased.  A text with
fewer words than a shingle is one shingle; null, empty and blank texts have
fingerprint 0 and are linked like any other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.components import connected_components
from tallyline.llm.storage import map_arrow, matching, stored, text_digest
from tallyline.sources.tables import read_table

#: Row ``256 * k + b``: the bits of byte value ``b`` standing at byte ``k`` of a hash.
BYTE_BITS = np.arange(256)[:, None] >> np.arange(8) & 1
PLACES = 256 * np.arange(8)
CROWD = 500


def fingerprint(text: str | None, width: int) -> int:
    words = (text or "").encode().lower().split()  # for bytes, both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - width + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)],
                      dtype="<u8")
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + PLACES).ravel(), minlength=2048).reshape(8, 256)
    ones = (seen @ BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, digest, bits``: the fingerprint of each text as a signed 64-bit number, and a digest of the text."""
    def compute(batches):
        for batch in batches:
            found = [fingerprint(t, width) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), pa.array(found, pa.int64())],
                                             ["doc_id", "digest", "bits"])

    return map_arrow(documents.select("doc_id", "text", text_digest().alias("digest")), compute,
                     "doc_id bigint, digest bigint, bits bigint")


def close_pairs(distinct: DataFrame, distance: int, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` that connect all of the different ``bits`` that differ in at most ``distance`` places."""
    blocks = distance + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]

    def block(k: int):
        return F.shiftrightunsigned("bits", cuts[k]).bitwiseAND(F.lit((1 << cuts[k + 1] - cuts[k]) - 1))

    keys = F.array(*[F.struct(F.lit(n).alias("pair"), block(i).alias("x"), block(j).alias("y"))
                     for n, (i, j) in enumerate(combinations(range(blocks), 2))])
    each = distinct.select("bits", F.inline(keys))
    members = stored(each.groupBy("pair", "x", "y").agg(F.count("*").alias("members")).where("members > 1"), "members")
    shared = stored(each.join(members, ["pair", "x", "y"]), "blocks")
    crowded = F.col("members") > (crowd if distance <= 2 else 1 << 62)
    one, other = (shared.where(~crowded).select("pair", "x", "y", F.col("bits").alias(name)) for name in "ab")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = one.join(other, ["pair", "x", "y"]).where((F.col("a") < F.col("b")) & (differing <= distance))

    near = F.concat(F.array("bits"), F.array(*[
        F.col("bits").bitwiseXOR(F.lit((1 << k) - (1 << 64 if k == 63 else 0))) for k in range(64)]))
    met = (shared.where(crowded).select("bits").distinct().select("bits", F.explode(near).alias("place"))
           .groupBy("place").agg(F.sort_array(F.collect_set("bits")).alias("all")).where(F.size("all") > 1))
    # All that meet are within two bits of each other; for smaller distances the pairs are checked.
    first = F.transform("all", lambda x: F.struct(F.col("all")[0].alias("a"), x.alias("b")))
    every = F.flatten(F.transform("all", lambda x: F.transform("all", lambda y: F.struct(x.alias("a"), y.alias("b")))))
    at_places = met.select(F.inline(first if distance == 2 else every)).where((F.col("a") < F.col("b"))
                                                                             & (differing <= distance))
    return pairs.select("a", "b").unionAll(at_places).distinct()


def near_duplicates(documents: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, digest, bits, root, component_id`` of every row of ``documents`` (``doc_id, text``).

    ``width`` is the number of words in a shingle.  Rows of one component have
    the same ``root``, its smallest fingerprint; ``component_id`` is its
    smallest id, null if it has none.
    """
    found = stored(fingerprints(documents, width), "fingerprints")
    distinct = stored(found.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct")
    roots = connected_components(close_pairs(distinct.select("bits"), distance))
    linked = stored(distinct.join(roots.withColumnRenamed("node", "bits"), "bits"), "linked")
    smallest = linked.join(linked.groupBy("root").agg(F.min("first").alias("smallest")), "root")
    components = stored(distinct.join(smallest.select("bits", "root", "smallest"), "bits", "left").select(
        "bits", F.coalesce("root", "bits").alias("root"),
        F.when(F.col("root").isNull(), F.col("first")).otherwise(F.col("smallest")).alias("component_id")), "components")
    # Both sides are stored tables, so Spark can split the rows of a text that has very many copies.
    return found.join(components, "bits").select("doc_id", "digest", "bits", "root", "component_id")


def drop_near_duplicates(documents: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """One document of each component: the one with the smallest id; one of the rows that repeat it."""
    found = stored(near_duplicates(documents, width, distance), "components")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    kept = stored(found.groupBy("root").agg(F.min(order).alias("kept")).select("kept.doc_id", "kept.digest"), "kept")
    rows = matching(documents, kept, "left_semi")
    if found.groupBy("doc_id", "digest").count().where("count > 1").isEmpty():
        return rows
    return rows.dropDuplicates(["doc_id", "text"])


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint (hexadecimal) and component of every document: three-word shingles, up to two bits apart."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), width=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
