"""The best documents for each of many queries, by a pipeline over the terms' owners.

The index is split twice.  Documents stay in shards, the blocks in which they
were read, and each owner holds the postings of some terms: the first owner
has the rarest ones, the last the most common.  Queries travel in bundles.  For every
shard a bundle passes one owner after the other and carries its accumulators,
the documents found so far and their scores; an owner adds what its own terms
give (a cogroup of the bundle with the owner's postings) and hands the bundle
on.  Rare terms come first, so that few documents are carried for long, and a
document is left behind once it can't reach the best ``most`` any more, even if
it had all terms still to come.  The last owner gives each shard's best, and the best
of these are the result.

A term ``t`` weighs ``w = floor(1000 ln((2N+2) / (2 df+1)))`` and gives a document
``w * (10^9 tf div (1000 tf + 20 m))``, with ``m = 50 + 50 n N div L``: ``N`` documents
have a term, ``L`` terms in all; ``n`` terms are in this one.  All sums are exact integers.

Terms are runs of ASCII letters and digits and of all other characters beyond
ASCII; only A-Z are lower-cased.  Null and empty texts have none.  Rows of
``queries`` with equal ids are one query; a repeated document is ranked as often as
it occurs, documents without id after those of equal score.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.storage import map_arrow, slices_of_words, stored
from tallyline.session import ship_with_tasks
from tallyline.sources.tables import read_table

#: Makes A-Z lower case and every ASCII character but letters and digits a space.
TO_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: An owner's terms occur in less than this share of the documents, and in no less than that of the owner before.
OWNERS = (0.001, 0.01, 0.1, 1.1)
#: A shard is closed at so many documents or terms, and a bundle has about so many queries.
SHARD_DOCUMENTS, SHARD_TERMS, BUNDLE = 1 << 15, 8_000_000, 256
#: No document gets more from a term than its weight times this.
MOST_GAIN = 1_000_000

INDEX_SCHEMA = pa.schema([("shard", pa.int64()), ("term", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                          ("places", pa.binary()), ("numbers", pa.binary()), ("with_terms", pa.int64()), ("terms", pa.int64())])
INDEX = "shard bigint, term string, doc_ids array<bigint>, places binary, numbers binary, with_terms bigint, terms bigint"
BUNDLE_SCHEMA = pa.schema([("shard", pa.int64()), ("bundle", pa.int64()), ("query", pa.string()),
                           ("doc_ids", pa.list_(pa.int64())), ("places", pa.binary()), ("numbers", pa.binary())])
BUNDLES = "shard bigint, bundle bigint, query string, doc_ids array<bigint>, places binary, numbers binary"
BEST_SCHEMA = pa.schema([("query", pa.string()), ("doc_id", pa.int64()), ("score", pa.int64())])
BEST = "query string, doc_id bigint, score bigint"


def count_terms(text: str | None, wanted) -> tuple[int, Counter]:
    """The number of terms in ``text``, and how often each of ``wanted`` occurs."""
    total, found = 0, Counter()
    for part in slices_of_words((text or "").encode().translate(TO_TERMS)):
        terms = part.split()
        total += len(terms)
        found.update(filter(wanted.__contains__, terms))
    return total, found


def query_terms(queries: DataFrame) -> DataFrame:
    """``query, term``: the different terms of every query, whose id is given as text."""
    def split(batches):
        for batch in batches:
            for query, text in zip(batch.column("query").to_pylist(), batch.column("text").to_pylist(), strict=True):
                terms = sorted({t for part in slices_of_words((text or "").encode().translate(TO_TERMS)) for t in part.split()})
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(terms), pa.string()),
                                                  pa.array(terms, pa.binary()).cast(pa.string())], ["query", "term"])

    return map_arrow(queries.select(F.col("item_id").cast("string").alias("query"), "text"), split,
                     "query string, term string").distinct()


def index_documents(documents: DataFrame, terms: list[str]) -> DataFrame:
    """The postings of ``terms`` in shards of documents.

    Each shard has one row without term: the ids of its documents, the ``numbers`` of
    their terms, and how many documents and terms count; and one row per term that
    it holds: ``places`` in these lists and ``numbers`` of occurrences.
    """
    def build(batches):
        wanted = {t.encode(): k for k, t in enumerate(terms)}
        task, shard = TaskContext.get().partitionId(), 0
        doc_ids, lengths, postings, held = [], [], [], 0

        def rows():
            term, place, times = (np.concatenate(p) for p in zip(*postings, strict=True))
            order = np.argsort(term, kind="stable")
            term, place, times = term[order], place[order], times[order]
            starts = np.flatnonzero(np.diff(term, prepend=-1)).tolist()
            common, counted = {"shard": (task << 24) + shard}, np.array(lengths, "<i8")
            return pa.RecordBatch.from_pylist([
                {**common, "doc_ids": doc_ids, "numbers": counted.tobytes(), "with_terms": int(np.count_nonzero(counted)),
                 "terms": int(counted.sum())},
                *({**common, "term": terms[term[a]], "places": place[a:b].tobytes(), "numbers": times[a:b].tobytes()}
                  for a, b in pairwise([*starts, len(term)]))], INDEX_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                total, found = count_terms(text, wanted)
                postings.append((np.fromiter(map(wanted.__getitem__, found), np.int32, len(found)),
                                 np.full(len(found), len(doc_ids), "<i4"), np.fromiter(found.values(), "<i4", len(found))))
                doc_ids.append(doc_id)
                lengths.append(total)
                held += total
                if len(doc_ids) >= SHARD_DOCUMENTS or held >= SHARD_TERMS:
                    yield rows()
                    doc_ids, lengths, postings, held, shard = [], [], [], 0, shard + 1
        if doc_ids:
            yield rows()

    return map_arrow(documents.select("doc_id", "text"), build, INDEX)


def owner_stage(number: int, documents: int, terms: int, most: int):
    """What owner ``number`` does with a bundle and its own postings for one shard."""
    last = number == len(OWNERS) - 1

    def add(carried: pa.Table, postings: pa.Table) -> pa.Table:
        found, to_come, doc_ids = defaultdict(list), {}, []
        for row in carried.to_pylist():
            if row["doc_ids"] is not None:
                directory, doc_ids = row, row["doc_ids"]
                size = 50 + 50 * np.frombuffer(row["numbers"], "<i8") * documents // terms
            else:
                found[row["query"]].append((np.frombuffer(row["places"], "<i4"), np.frombuffer(row["numbers"], "<i8")))
        for row in postings.to_pylist():
            places, times = np.frombuffer(row["places"], "<i4"), np.frombuffer(row["numbers"], "<i4").astype(np.int64)
            gains = row["weight"] * (1_000_000_000 * times // (1000 * times + 20 * size[places]))
            for query in row["queries"]:
                found[query["query"]].append((places, gains))
                to_come[query["query"]] = query["to_come"][number]
        out = [] if last else [directory]
        for query, parts in found.items():
            scores = np.zeros(len(doc_ids), np.int64)
            for places, gains in parts:
                scores[places] += gains
            places = np.flatnonzero(scores)
            scores = scores[places]
            if len(places) > most:
                least = np.partition(scores, -most)[-most] - (0 if last else to_come.get(query, MOST_GAIN << 40))
                places, scores = places[scores >= least], scores[scores >= least]
            if last:
                best = sorted((-s, doc_ids[p] is None, doc_ids[p] or 0) for s, p in zip(scores.tolist(), places, strict=True))
                out += [{"query": query, "doc_id": None if none else doc_id, "score": -s} for s, none, doc_id in best[:most]]
            else:
                out.append({"shard": directory["shard"], "bundle": directory["bundle"], "query": query,
                            "places": places.astype("<i4").tobytes(), "numbers": scores.tobytes()})
        return pa.Table.from_pylist(out, BEST_SCHEMA if last else BUNDLE_SCHEMA)

    return add


def route(wanted: DataFrame, frequencies: DataFrame, documents: int, bundles: int) -> DataFrame:
    """``term, bundle, owner, weight, queries``: which queries of a bundle want a term, and what later owners can add at most."""
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.col("df") >= share * documents).cast("int") for share in OWNERS[:-1])
    weighted = wanted.join(frequencies.select("term", weight.alias("weight"), owner.alias("owner")).where("weight > 0"), "term")
    to_come = F.array(*[F.coalesce(F.sum(F.when(F.col("owner") > k, F.col("weight") * MOST_GAIN)), F.lit(0).cast("long"))
                        for k in range(len(OWNERS))])
    bounds = weighted.groupBy(F.col("query").alias("of")).agg(to_come.alias("to_come"))
    return (weighted.join(bounds, F.col("query").eqNullSafe(F.col("of")))
            .groupBy("term", F.pmod(F.xxhash64("query"), F.lit(bundles)).alias("bundle"), "owner", "weight")
            .agg(F.collect_list(F.struct("query", "to_come")).alias("queries")))


def best_of_shards(documents: DataFrame, wanted: DataFrame, most: int) -> DataFrame:
    """The best documents of every shard for the queries in ``wanted`` (``query, term``)."""
    terms = [r["term"] for r in wanted.select("term").distinct().collect()]
    index = stored(index_documents(documents, terms), "postings")
    directory = index.where("term is null")
    postings = index.where("term is not null").select("shard", "term", "places", "numbers").toDF("shard", "term", "places", "numbers")
    n_documents, n_terms = directory.agg(F.sum("with_terms"), F.sum("terms")).first()
    bundles = max(1, -(-wanted.select("query").distinct().count() // BUNDLE))
    frequencies = postings.groupBy("term").agg(F.sum(F.octet_length("places") / 4).cast("long").alias("df"))
    routes = stored(route(wanted, frequencies, n_documents or 0, bundles), "routes")
    carried = directory.select("shard", F.explode(F.expr(f"sequence(0L, {bundles - 1}L)")).alias("bundle"),
                               F.lit(None).cast("string").alias("query"), "doc_ids", "places", "numbers")
    ship_with_tasks()
    for number in range(len(OWNERS)):
        own = postings.join(routes.where(F.col("owner") == number), "term")
        last = number == len(OWNERS) - 1
        carried = carried.groupBy("shard", "bundle").cogroup(own.groupBy("shard", "bundle")).applyInArrow(
            owner_stage(number, n_documents or 0, n_terms or 1, most), BEST if last else BUNDLES)
    return carried


def search(documents: DataFrame, queries: DataFrame, most: int = 50, terms_at_once: int = 1_000_000) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` best documents above 0 for each of ``queries`` (``item_id, text``).

    Tasks know the terms of the queries while they read the documents.  Queries
    with more than about ``terms_at_once`` terms together are answered in
    parts, and each part reads the documents again.
    """
    wanted = stored(query_terms(queries), "query-terms")
    parts = max(1, -(-wanted.count() // terms_at_once))
    part = F.pmod(F.xxhash64("query", F.lit(1)), F.lit(parts))
    found = [best_of_shards(documents, wanted.where(part == k), most) for k in range(parts)]
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select(F.col("query").cast(queries.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), most=50)
