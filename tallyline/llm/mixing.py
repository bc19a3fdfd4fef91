"""Mixing sources to target weights with balanced sampling.

A source's target over its size says how often each of its documents should be
taken, say 1.3 times.  Every document is taken the whole number of times; the
fraction becomes an inclusion probability, and the cube method decides who is
taken once more.  It moves the probabilities of three documents at a time in
the one direction that changes neither their sum (documents) nor their sum
weighted by size (tokens), until one of them is 0 or 1 and makes room for the
next.  So both totals of a source stay what they were expected to be.

The documents of a source are dealt to groups of bounded size, each of which
leaves at most two undecided.  Those of all groups meet again in the next
level, until one group is left.  There, a few documents of all sizes are kept back for
the landing: of all ways to take or leave them and the undecided two, the one
whose totals come closest is taken.  Random numbers depend on seed, source, ids and texts only.

Sizes are words between ASCII white space; null texts have none.  Null is a
source of its own, the last.  Rows with the same id, text and source count as one document.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.storage import stored, text_digest
from tallyline.operators.ranking import with_row_number
from tallyline.session import ship_with_tasks
from tallyline.sources.tables import read_table

GROUP = 8192
MOST_COPIES = 3
SURE = 1e-9
#: Documents kept back for the landing, which tries all ways to take them.
LANDING = 10


def word_count(text: Column) -> Column:
    """Words between ASCII white space."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def source_targets(sizes: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from ``source, size``.

    Sources weigh 1, 2, 3, 1, ... in the order of their names and share the
    total size.  No target exceeds ``most_copies`` times its source's size;
    the excess goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = stored(with_row_number(totals, [F.col("source").asc_nulls_last()], "place"), "sources")
    weight = F.pmod(F.col("place") - 1, F.lit(3)) + 1
    cap = F.col("source_size") * most_copies
    level, full = 0.0, -1
    while True:  # size per weight of the sources below their cap; rises as more of them are capped
        capped = cap <= F.lit(level) * weight
        row = ranked.agg(F.sum("source_size").alias("total"), F.sum(F.when(capped, cap).otherwise(0)).alias("capped"),
                         F.sum(F.when(capped, 0).otherwise(weight)).alias("weights"),
                         F.sum(capped.cast("int")).alias("full")).first()
        if row["full"] == full or not row["weights"]:
            break
        full, level = row["full"], (row["total"] - row["capped"]) / row["weights"]
    return ranked.select("source", "source_size", F.least(cap.cast("double"), F.lit(level) * weight).alias("target"))


def of_all_sizes(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The places of up to ``LANDING`` undecided documents, evenly from the smallest to the largest."""
    undecided = np.flatnonzero((chance > SURE) & (chance < 1 - SURE))
    count = min(LANDING, len(undecided))
    by_size = undecided[np.argsort(size[undecided], kind="stable")]
    return by_size[np.arange(count) * (len(undecided) - 1) // max(1, count - 1)]


def flight(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Move ``chance`` to 0 and 1, at most two of them left between; with ``land``, none."""
    kept = set(of_all_sizes(size, chance).tolist()) if land else set()
    s, p = size.astype(float).tolist(), chance.tolist()
    luck = rng.random(len(p)).tolist()
    active: list[int] = []
    for k in sorted(range(len(p)), key=kept.__contains__):
        if not SURE < p[k] < 1 - SURE:
            p[k] = float(round(p[k]))
            continue
        active.append(k)
        if k in kept or len(active) < 3:
            continue
        a, b, c = active
        u = (s[c] - s[b], s[a] - s[c], s[b] - s[a])
        if u == (0.0, 0.0, 0.0):
            u = (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / x if x > 0 else -p[i] / x for i, x in zip(active, u, strict=True) if x)
        down = min(p[i] / x if x > 0 else (p[i] - 1) / x for i, x in zip(active, u, strict=True) if x)
        step = up if luck[k] * (up + down) < down else -down
        for i, x in zip(active, u, strict=True):
            p[i] += step * x
            if not SURE < p[i] < 1 - SURE:
                p[i] = float(round(p[i]))
        active = [i for i in active if 0 < p[i] < 1]
    if land and active:
        sizes, chances = np.array([s[i] for i in active]), np.array([p[i] for i in active])
        ways = np.arange(1 << len(active))[:, None] >> np.arange(len(active)) & 1
        miss = abs(ways @ sizes - chances @ sizes) + sizes.mean() / 100 * abs(ways.sum(axis=1) - chances.sum())
        for i, take in zip(active, ways[np.argmin(miss)], strict=True):
            p[i] = float(take)
    return np.array(p)


def balanced_sample(units: DataFrame, seed: int = 0, group: int = GROUP) -> DataFrame:
    """Decide the ``chance`` of every row of ``units`` (``doc_id, digest, source, size, chance``): afterwards it is 0 or 1."""
    ship_with_tasks()
    schema, names = units.schema, units.columns

    def decide(rows: pa.Table) -> pa.Table:  # as Arrow data, which keeps large ids exact beside null ones
        rows = rows.sort_by([(c, "ascending") for c in ("order", "doc_id", "digest")])
        rng = np.random.default_rng([seed, *np.frombuffer(np.int64(rows["stream"][0].as_py()).tobytes(), np.uint32)])
        chance = flight(rows["size"].to_numpy(), rows["chance"].to_numpy(), rng, rows["groups"][0].as_py() == 1)
        return rows.drop_columns("chance").append_column("chance", pa.array(chance)).select(names)

    decided, level = [], 0
    while True:
        groups = stored(units.groupBy("source").agg(F.ceil(F.count("*") / group).alias("groups")), "groups")
        dealt = units.alias("u").join(groups.alias("g"), F.col("u.source").eqNullSafe(F.col("g.source"))).select(
            "u.*", "groups", F.xxhash64("doc_id", "digest", F.lit(level)).alias("order"))
        dealt = dealt.withColumn("part", F.pmod("order", F.col("groups")))
        dealt = dealt.withColumn("stream", F.xxhash64("u.source", "part", F.lit(level)))
        done = stored(dealt.groupBy("source", "part").applyInArrow(decide, schema), "sampled")
        decided.append(done.where("chance in (0, 1)"))
        units, level = done.where("chance not in (0, 1)"), level + 1
        if units.isEmpty():
            return reduce(DataFrame.unionByName, decided)


def mix(documents: DataFrame, seed: int = 0, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often each document is taken: ``doc_id, digest`` (of the text) ``, source, size, source_size, target, copies``."""
    sizes = stored(documents.select("doc_id", text_digest().alias("digest"), "source", word_count(F.col("text")).alias(
        "size")).groupBy("doc_id", "digest", "source").agg(F.sum("size").alias("size")), "sizes")
    targets = stored(source_targets(sizes, most_copies), "targets")
    same_source = F.col("d.source").eqNullSafe(F.col("t.source"))
    times = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most_copies))))
    times = F.coalesce(times, F.lit(1.0))
    with_times = sizes.alias("d").join(targets.alias("t"), same_source).select(
        "d.*", (times - F.floor(times)).alias("chance"))
    sampled = balanced_sample(with_times, seed)
    return sampled.alias("d").join(targets.alias("t"), same_source).select(
        "doc_id", "digest", "d.source", "size", "source_size", "target", (F.floor(times) + F.col("chance")).cast("int").alias("copies"))


def take_mix(documents: DataFrame, seed: int = 0, most_copies: int = MOST_COPIES) -> DataFrame:
    """The documents as ``mix`` takes them: a row for each time, with all columns."""
    times = stored(mix(documents, seed, most_copies).where("copies > 0").select("doc_id", "digest", "source", "copies"), "copies")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_digest().alias("of_text"),
                            F.col("source").alias("origin"))
    taken = rows.join(times, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("of_text") == F.col("digest"))
                      & F.col("origin").eqNullSafe(F.col("source")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents; ``taken`` counts the words taken of each, repeats included."""
    mixed = mix(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")
