"""Document quality by hierarchical empirical Bayes: the text's own evidence on top of its site's record.

A linear model over the way a text is written gives its evidence, in log-odds
of being good.  The average over a path of a site tells how good that path is;
with few documents it is pulled towards the average of the whole site, and
that towards the average of all documents.  How hard depends on how much sites
and paths differ in this corpus, which is estimated from the same grouped
sums.  The posterior adds the evidence to the log-odds of the path.

Texts without words have no evidence and get their path's average.  Null hosts
and paths are sites and paths of their own.  Without labelled rows, evidence is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.linear import fit_logistic
from tallyline.llm.storage import labelled_sample, map_arrow, stored
from tallyline.llm.style import N_MEASURES, N_STEPS, measures, steps
from tallyline.session import ship_with_tasks
from tallyline.sources.tables import read_table


def text_measures(text: str | None) -> tuple[float, ...]:
    raw = (text or "").encode()
    return measures(raw, raw.split())


@dataclass
class StyleModel:
    """Weight of each step of each measure, their offset, and the log-odds of good among the labelled rows."""

    weights: np.ndarray
    offset: float
    base: float

    def evidence(self, values: np.ndarray) -> np.ndarray:
        """What the rows of ``text_measures`` add to the log-odds of good, whatever these were before."""
        return np.where(values.any(axis=1), self.weights[steps(values)].sum(axis=1) + self.offset, 0.0)


def fit_style(values: np.ndarray, good: np.ndarray) -> StyleModel:
    """Fit on rows of ``text_measures`` with labels 0 and 1."""
    numbers = steps(values)
    n = len(good)
    weights, _, intercept = fit_logistic(numbers.ravel(), np.arange(n) * N_MEASURES, good, N_MEASURES * N_STEPS, steps=200)
    share = (good.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    return StyleModel(weights, intercept - base if n else 0.0, base)


def fit_on_sample(documents: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> StyleModel:
    """Fit on at most ``sample_rows`` documents with a ``quality`` label (1 good, 0 bad)."""
    def describe(batches):
        for batch in batches:
            rows = [list(map(float, text_measures(t))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64())),
                                              batch.column("good")], ["doc_id", "measures", "good"])

    sample = labelled_sample(documents, labels, ["quality"], sample_rows)
    rows = map_arrow(sample.select("doc_id", "text", F.col("quality").cast("double").alias("good")), describe,
                     "doc_id bigint, measures array<double>, good double").collect()
    rows = sorted(rows, key=lambda r: r["doc_id"])
    return fit_style(np.array([r["measures"] for r in rows]).reshape(-1, N_MEASURES), np.array([r["good"] for r in rows]))


def evidence_column(text: Column, model: StyleModel) -> Column:
    ship_with_tasks()

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series(model.evidence(np.array([text_measures(t) for t in texts], dtype=float).reshape(-1, N_MEASURES)))

    return evidence(text)


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def pull(rates: DataFrame, average: float) -> float:
    """How many documents the common average counts for, given the ``rate`` and ``n`` of each group.

    The more the groups differ beyond chance, the fewer.
    """
    row = rates.agg((F.sum(F.col("n") * (F.col("rate") - average) ** 2) / F.sum("n")).alias("spread"),
                    (F.count("*") / F.sum("n")).alias("chance")).first()
    common = average * (1 - average)
    between = (row["spread"] or 0.0) - common * (row["chance"] or 0.0)
    return float(np.clip(common / between - 1, 1, 1e4)) if between > 0 else 1e4


def site_records(scored: DataFrame, base: float) -> DataFrame:
    """``host, path, prior``: log-odds of good for a document of each path, from ``host, path, evidence``.

    ``base`` is the log-odds of good that a document has before anything is known.
    """
    good = 1 / (1 + F.exp(-(F.col("evidence") + F.lit(base))))
    paths = stored(scored.groupBy("host", "path").agg(F.sum(good).alias("good"), F.count("*").alias("n")), "paths")
    total = paths.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    average = float(np.clip((total["good"] or 0.0) / (total["n"] or 1), 0.001, 0.999))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    by_host = pull(hosts.withColumn("rate", F.col("good") / F.col("n")), average)
    by_path = pull(paths.withColumn("rate", F.col("good") / F.col("n")), average)
    hosts = hosts.select(F.col("host").alias("site"), ((F.col("good") + by_host * average) / (F.col("n") + by_host)).alias("site_rate"))
    rate = (F.col("good") + by_path * F.col("site_rate")) / (F.col("n") + by_path)
    return stored(paths.join(hosts, F.col("host").eqNullSafe(F.col("site"))).select(
        "host", "path", log_odds(F.greatest(F.lit(0.001), F.least(F.lit(0.999), rate))).alias("prior")), "records")


def judge_quality(documents: DataFrame, labels: DataFrame, host: Column, path: Column, least: float = 0.5) -> DataFrame:
    """``row, evidence, quality, kept`` of every document.

    ``row`` holds all columns of the document, whatever their names;
    ``quality`` is the posterior probability of good, and ``kept`` says that it
    is ``least`` or more.
    """
    model = fit_on_sample(documents, labels)
    scored = documents.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"),
                              evidence_column(F.col("text"), model).alias("evidence"))
    records = site_records(scored.select("host", "path", "evidence"), model.base).alias("r")
    joined = scored.alias("d").join(records, F.col("d.host").eqNullSafe(F.col("r.host"))
                                    & F.col("d.path").eqNullSafe(F.col("r.path")))
    quality = 1 / (1 + F.exp(-(F.col("evidence") + F.col("prior"))))
    return joined.select("row", "evidence", quality.alias("quality"), (quality >= least).alias("kept"))


def drop_bad(documents: DataFrame, labels: DataFrame, host: Column, path: Column, least: float = 0.5) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    return judge_quality(documents, labels, host, path, least).where("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document; a source is a site, and each language in it a path."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                           F.col("source"), F.col("lang"))
    return judged.select("row.doc_id", "evidence", "quality", "kept")
