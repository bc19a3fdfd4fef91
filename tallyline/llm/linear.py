"""Logistic regression over sparse 0/1 features, in numpy.

Rows are ragged lists of feature numbers: ``flat`` holds them one row after
another and ``starts`` where each row begins.
"""

from __future__ import annotations

import numpy as np


def ragged(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """``flat, starts`` of a list of integer lists."""
    sizes = np.array([len(r) for r in rows], dtype=np.int64)
    flat = np.fromiter((x for r in rows for x in r), dtype=np.int64, count=int(sizes.sum()))
    return flat, np.concatenate([[0], np.cumsum(sizes)])[:-1]


def row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values of each row; an empty row gives 0."""
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[np.append(starts[1:], len(values))] - total[starts]


def sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -35, 35)))


def fit_logistic(flat: np.ndarray, starts: np.ndarray, y: np.ndarray, n_features: int, *,
                 dense: np.ndarray | None = None, l2: float = 1.0, steps: int = 100,
                 rate: float = 0.1) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights of the sparse features, of the ``dense`` columns, and the intercept.

    Full-batch Adam on the mean log loss; ``l2`` is the penalty of one row.
    Without rows, all weights are 0.
    """
    n = len(y)
    dense = np.zeros((n, 0)) if dense is None else dense
    theta = np.zeros(n_features + dense.shape[1] + 1)
    if n == 0:
        return theta[:n_features], theta[n_features:-1], 0.0
    rate_of_ones = np.clip(y.mean(), 0.5 / n, 1 - 0.5 / n)
    theta[-1] = np.log(rate_of_ones / (1 - rate_of_ones))
    rows = np.repeat(np.arange(n), np.diff(np.append(starts, len(flat))))
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = row_sums(theta[flat], starts) + dense @ theta[n_features:-1] + theta[-1]
        wrong = (sigmoid(z) - y) / n
        gradient = np.concatenate([np.bincount(flat, weights=wrong[rows], minlength=n_features),
                                   dense.T @ wrong, [wrong.sum()]])
        gradient[:-1] += l2 / n * theta[:-1]
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        shrink = rate * (1 - step / (steps + 1))
        theta -= shrink * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    return theta[:n_features], theta[n_features:-1], float(theta[-1])


def best_threshold(scores: np.ndarray, y: np.ndarray) -> float:
    """The cut that gives the best F1 for ``score >= cut``, midway between neighbouring scores."""
    if not len(y) or not y.any():
        return 1.0
    order = np.argsort(-scores, kind="stable")
    s, hits = scores[order], np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    f1[:-1][s[:-1] == s[1:]] = -1  # equal scores can't be separated
    k = int(np.argmax(f1))
    return float((s[k] + s[k + 1]) / 2) if k + 1 < len(s) else float(s[k])
