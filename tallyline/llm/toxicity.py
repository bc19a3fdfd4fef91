"""Toxicity by a classifier chain.

The categories are flags of the labels, predicted one after another; the last
one decides.  Each link is a linear model over the words of a text and over the
probabilities that the earlier links gave; for training, these come from models
that did not see the row (out-of-fold predictions), so that a link learns how
far to trust them.

Texts: a word is a run of letters in lower case; its features are the word
itself and its first five letters, which catches inflected forms.  Marks
repeated in a row, such as ``!!``, are features too.  A feature counts once per
text.  Null and empty texts have no features and get the base rates.  Without labelled rows, every probability is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.linear import best_threshold, fit_logistic, ragged, row_sums, sigmoid
from tallyline.llm.storage import labelled_sample, map_arrow
from tallyline.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
REPEATED_MARK = re.compile(r"([^\w\s])\1")
STEM = 5


def features(text: str | None) -> set[str]:
    """The words of a text, their beginnings (marked with ``*``), and its repeated marks."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM} | {m * 2 for m in REPEATED_MARK.findall(text or "")}


@dataclass
class Chain:
    """``vocabulary``: feature to its number; a link for each category, in order."""

    categories: list[str]
    vocabulary: dict[str, int]
    links: list[tuple[np.ndarray, np.ndarray, float]]
    threshold: float

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """One row per text, one column per category."""
        known = set(self.vocabulary)
        flat, starts = ragged([[self.vocabulary[f] for f in sorted(known & features(t))] for t in texts])
        out = np.zeros((len(texts), 0))
        for weights, earlier, intercept in self.links:
            z = row_sums(weights[flat], starts) + out @ earlier + intercept
            out = np.column_stack([out, sigmoid(z)])
        return out


def fit_chain(rows: Sequence[Collection[str]], labels: np.ndarray, categories: list[str], *, folds: int = 3,
              max_features: int = 400, min_texts: int = 4) -> Chain:
    """Fit one link per column of ``labels`` (0/1), in the order of ``categories``.

    A link is fitted on the rows whose label is known (not NaN); a category without any counts as never seen.
    ``rows`` holds the ``features`` of each text.  Keeps the ``max_features`` features whose presence tells most about any
    category.  The last category decides; its threshold has the best F1 on
    out-of-fold predictions.
    """
    if not rows:
        return Chain(categories, {}, [(np.zeros(0), np.zeros(k), -35.0) for k in range(len(categories))], 1.0)
    labels = np.where(np.isnan(labels).all(axis=0), 0.0, labels)
    seen = Counter(f for r in rows for f in r)
    names = sorted(f for f, n in seen.items() if n >= min_texts)
    number = {f: i for i, f in enumerate(names)}
    flat, starts = ragged([sorted(number[f] for f in r if f in number) for r in rows])
    owner = np.repeat(np.arange(len(rows)), np.diff(np.append(starts, len(flat))))
    n, with_f = len(rows), np.bincount(flat, minlength=len(names))
    worth = np.zeros(len(names))
    for y in labels.T:  # a signed chi-square statistic of presence against the label
        y = np.where(np.isnan(y), np.nanmean(y), y)
        both, expected = np.bincount(flat, weights=y[owner], minlength=len(names)), with_f * y.mean()
        worth = np.maximum(worth, (both - expected) ** 2 / (expected * (1 - with_f / (n + 1)) + 1))
    keep = np.sort(np.argsort(-worth, kind="stable")[:max_features])
    vocabulary = {names[k]: i for i, k in enumerate(keep)}
    flat, starts = ragged([sorted(vocabulary[f] for f in r if f in vocabulary) for r in rows])
    ends = np.append(starts[1:], len(flat))
    fold = np.arange(n) % folds

    def part(chosen):
        return ragged([flat[a:b] for a, b, c in zip(starts, ends, chosen, strict=True) if c])

    links, earlier = [], np.zeros((n, 0))
    for y in labels.T:
        held_out, known = np.zeros(n), ~np.isnan(y)
        for k in range(folds):
            fit, rest = (fold != k) & known, fold == k
            w, d, b = fit_logistic(*part(fit), y[fit], len(keep), dense=earlier[fit])
            held_out[rest] = sigmoid(row_sums(w[(p := part(rest))[0]], p[1]) + earlier[rest] @ d + b)
        links.append(fit_logistic(*part(known), y[known], len(keep), dense=earlier[known]))
        earlier = np.column_stack([earlier, held_out])
    return Chain(categories, vocabulary, links, best_threshold(earlier[known, -1], y[known]))


def score_toxicity(documents: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id``, a probability per category, and ``toxic``: the last one reaches the threshold."""
    names = [f"p_{c}" for c in chain.categories]

    def score(batches):
        for batch in batches:
            p = chain.probabilities(batch.column("text").to_pylist())
            columns = [batch.column("doc_id"), *(pa.array(c) for c in p.T), pa.array(p[:, -1] >= chain.threshold)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names, "toxic"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {id_type}", *(f"`{n}` double" for n in names), "toxic boolean"])
    return map_arrow(documents.select("doc_id", "text"), score, schema)


def document_toxicity(spark: SparkSession, tables_dir: str, sample_rows: int = 6000,
                      flags: Sequence[str] = ("quality", "toxic")) -> DataFrame:
    """Judge every document; the chain is fitted on at most ``sample_rows`` labelled ones.

    ``flags`` are the columns of the labels to predict, in this order.  The last one decides and
    picks the rows; the others may be null in some.
    """
    documents = read_table(spark, tables_dir, "documents")
    sample = labelled_sample(documents, read_table(spark, tables_dir, "labels"), flags[-1:], sample_rows, flags[:-1])

    def describe(batches):
        for batch in batches:
            found = [sorted(features(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(pa.string())), batch.column("flags")],
                ["doc_id", "features", "flags"])

    known = F.array(*[F.col(c).cast("double") for c in flags]).alias("flags")
    described = map_arrow(sample.select("doc_id", "text", known), describe,
                          "doc_id bigint, features array<string>, flags array<double>")
    # As Arrow data, and each different feature held once: the sample's words are many, but they repeat.
    sampled = described.toArrow().combine_chunks().sort_by("doc_id")
    lists = pa.concat_arrays(sampled["features"].chunks or [pa.array([], pa.list_(pa.string()))])
    coded = lists.flatten().dictionary_encode()
    names, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
    found = [[names[c] for c in part] for part in np.split(codes, ends[:-1])] if len(ends) else []
    labels = np.array(sampled["flags"].to_pylist(), dtype=float).reshape(-1, len(flags))
    chain = fit_chain(found, labels, list(flags))
    return score_toxicity(documents, chain)
