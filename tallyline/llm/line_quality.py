"""Content or boilerplate, line by line, with a linear-chain conditional random field.

Each line with a word gets a score for either label from the way it is
written, each pair of neighbours one from their labels, and Viterbi decoding
finds the best labels of the whole text.  A text is kept if enough of its
words stand in content lines.

The field is fitted on texts labelled good or bad as a whole.  First all lines
take their text's label; then the lines that the field takes for content
although their text is bad are labelled content, and it is fitted again.

Null, empty and blank texts have no lines; their content share is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.storage import labelled_sample, map_arrow
from tallyline.llm.style import N_MEASURES, N_STEPS, SYMBOLS, measures, steps
from tallyline.sources.tables import read_table

N_FEATURES = N_MEASURES * N_STEPS + 2  # the last two: an equal line came before, or not
SYMBOL_TABLE = bytes(1 if chr(b) in SYMBOLS else 0 for b in range(256))


@dataclass
class LineField:
    """``weights``: feature by label (0 content, 1 boilerplate); ``moves``: label by next label."""

    weights: np.ndarray
    moves: np.ndarray

    def label(self, features: np.ndarray, sizes: list[int]) -> np.ndarray:
        """Viterbi decoding of many texts; ``sizes`` are their numbers of lines."""
        scores = self.weights[features].sum(axis=1)
        out = np.zeros(len(scores), dtype=np.int8)
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        first = 0
        for size in sizes:
            back, a, b = [], 0.0, 0.0
            for s0, s1 in scores[first:first + size].tolist():
                if back:
                    from0, from1 = a + stay0 < b + to0, a + to1 < b + stay1
                    a, b = max(a + stay0, b + to0) + s0, max(a + to1, b + stay1) + s1
                    back.append((from0, from1))
                else:
                    a, b = s0, s1
                    back.append((False, False))
            at = int(b > a)
            for k in range(size - 1, -1, -1):
                out[first + k] = at
                at = int(back[k][at])
            first += size
        return out


def line_features(text: str | None) -> tuple[list[tuple[float, ...]], list[int], int]:
    """Measures of each line that has a word, with a flag for earlier equals; words per line; number of such flags."""
    rows, counts, repeated, seen = [], [], 0, set()
    for line in (text or "").encode().split(b"\n"):
        words = line.split()
        if words:
            again = line in seen
            repeated += again
            seen.add(line)
            rows.append((*measures(line, words), again))
            counts.append(len(words))
    return rows, counts, repeated


def as_features(rows: list[tuple[float, ...]]) -> np.ndarray:
    values = np.array(rows, dtype=float).reshape(-1, N_MEASURES + 1)
    return np.column_stack([steps(values[:, :-1]), N_FEATURES - 1 - values[:, -1].astype(int)])


def fit_field(features: np.ndarray, labels: np.ndarray, sizes: list[int], *, window: int = 64, rounds: int = 120,
              l2: float = 1.0, rate: float = 0.1) -> LineField:
    """Maximise the likelihood of ``labels``.

    For fitting only, texts are cut into windows of ``window`` lines, which
    are worked on side by side: forward and backward over the lines of all.
    """
    lengths = np.array([min(window, size - k) for size in sizes for k in range(0, size, window)], dtype=int)
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    n = len(labels)
    weights, moves = np.zeros((N_FEATURES, 2)), np.zeros((2, 2))
    if not n:
        return LineField(weights, moves)
    active = [int((lengths > t).sum()) for t in range(lengths.max())]
    at = [first[:k] + t for t, k in enumerate(active)]
    one_hot = np.eye(2)[labels]
    truth = np.column_stack([np.bincount(features.ravel(), np.repeat(one_hot[:, y], features.shape[1]), N_FEATURES)
                             for y in (0, 1)])
    true_moves = np.zeros((2, 2))
    for before, after in zip(at, at[1:], strict=False):
        np.add.at(true_moves, (labels[before[:len(after)]], labels[after]), 1)
    size = weights.size
    theta = np.zeros(size + 4)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        weights, moves = theta[:size].reshape(-1, 2), theta[size:].reshape(2, 2)
        scores = weights[features].sum(axis=1)
        potential, jump = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(moves)
        forward, backward = np.zeros((n, 2)), np.ones((n, 2))
        for t, rows in enumerate(at):  # normalised at each line, so nothing under- or overflows
            f = potential[rows] * (forward[at[t - 1][:len(rows)]] @ jump if t else 1)
            forward[rows] = f / f.sum(axis=1, keepdims=True)
        pair = np.zeros((2, 2))
        for t in range(len(at) - 1, 0, -1):
            rows, before = at[t], at[t - 1][:len(at[t])]
            ahead = potential[rows] * backward[rows]
            both = forward[before][:, :, None] * jump * ahead[:, None, :]
            pair += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            b = ahead @ jump.T
            backward[before] = b / b.sum(axis=1, keepdims=True)
        marginal = forward * backward
        marginal /= marginal.sum(axis=1, keepdims=True)
        expected = np.column_stack([np.bincount(
            features.ravel(), np.repeat(marginal[:, y], features.shape[1]), N_FEATURES) for y in (0, 1)])
        gradient = (np.concatenate([(expected - truth).ravel(), (pair - true_moves).ravel()]) + l2 * theta) / n
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        theta -= rate * (1 - step / (rounds + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    return LineField(theta[:size].reshape(-1, 2).copy(), theta[size:].reshape(2, 2).copy())


def fit_from_texts(lines: list[list[tuple[float, ...]]], bad: list[bool]) -> LineField:
    """Fit on texts, each given as the measures of its lines, that are good or bad as a whole."""
    sizes = [len(rows) for rows in lines]
    features = as_features([row for rows in lines for row in rows])
    labels = np.repeat(np.array(bad, dtype=int), sizes)
    if not labels.any():  # nothing bad to learn from: all is content
        return LineField(np.zeros((N_FEATURES, 2)), np.zeros((2, 2)))
    return fit_field(features, labels & fit_field(features, labels, sizes).label(features, sizes), sizes)


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """How many words stand in runs of ``width`` words that occur at least twice in the text."""
    if len(words) < width + 1:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64)
    runs = ids[:len(ids) - width + 1].copy()
    for k in range(1, width):  # a number for each run of one more word, dense again after each step
        runs = runs * len(number) + ids[k:len(ids) - width + 1 + k]
        if k < width - 1:
            runs = np.unique(runs, return_inverse=True)[1]
    _, inverse, counts = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + width, -1)
    return int((np.cumsum(covered) > 0).sum())


def word_statistics(text: str | None) -> tuple[int, int, int, int]:
    """Number of words, code points in words, symbols, and words in repeated three-word runs."""
    raw = (text or "").encode()
    words = raw.split()  # bytes are split at ASCII white space only
    inside = b"".join(words)
    symbols = inside.translate(SYMBOL_TABLE).count(1)
    return len(words), len(inside.decode()), symbols, repeated_window_words(words)


def judge_lines(documents: DataFrame, field: LineField, min_content: float = 0.5) -> DataFrame:
    """Every document's word statistics and verdict.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    runs.  ``kept``: not so, and the share of words in content lines
    (``content_share``) is ``min_content`` or more.
    """
    def judge(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            lines = [line_features(t) for t in texts]
            sizes = [len(rows) for rows, _, _ in lines]
            labels = field.label(as_features([row for rows, _, _ in lines for row in rows]), sizes)
            ends = np.cumsum(sizes)
            out = []
            for text, (_, counts, repeated), end, size in zip(texts, lines, ends, sizes, strict=True):
                n, chars, symbols, in_runs = word_statistics(text)
                content = sum(c for c, bad in zip(counts, labels[end - size:end].tolist(), strict=True) if not bad)
                share = content / n if n else 0.0
                failed = n < 50 or 100 * in_runs > 50 * n
                out.append((n, chars, symbols, repeated, in_runs, failed, not failed and share >= min_content, share))
            columns = [pa.array(c) for c in zip(*out, strict=True)] if out else [pa.array([], k) for k in KINDS]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *NAMES])

    return map_arrow(documents.select("doc_id", "text"), judge,
                     "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                     "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double")


NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"]
KINDS = [*[pa.int64()] * 5, pa.bool_(), pa.bool_(), pa.float64()]


def document_line_quality(spark: SparkSession, tables_dir: str, sample_rows: int = 3000) -> DataFrame:
    """Judge every document; the field is fitted on at most ``sample_rows`` labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    sample = labelled_sample(documents, read_table(spark, tables_dir, "labels"), ["quality"], sample_rows)

    def describe(batches):
        for batch in batches:
            rows = [[list(map(float, r)) for r in line_features(t)[0]] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows, pa.list_(pa.list_(pa.float64()))), batch.column("bad")],
                ["doc_id", "lines", "bad"])

    described = map_arrow(sample.select("doc_id", "text", (F.col("quality") == 0).alias("bad")), describe,
                          "doc_id bigint, lines array<array<double>>, bad boolean")
    rows = sorted(described.collect(), key=lambda r: r["doc_id"])
    return judge_lines(documents, fit_from_texts([r["lines"] for r in rows], [r["bad"] for r in rows]))
