"""How a text is written, as a few numbers, and these numbers as steps for linear models."""

from __future__ import annotations

from operator import eq

import numpy as np

#: Characters that mark noise, tables and markup when there are many of them.
SYMBOLS = "#*$%&|<>"
_KINDS = bytearray(b"." * 256)
for _c in range(ord("A"), ord("Z") + 1):
    _KINDS[_c] = ord("U")
for _c in b"0123456789":
    _KINDS[_c] = ord("d")
for _c in SYMBOLS.encode():
    _KINDS[_c] = ord("s")
for _c in b"!?.,;:":
    _KINDS[_c] = ord("p")
KINDS = bytes(_KINDS)

#: The borders of the steps: shares of all characters or words, then number of words, then characters per word.
SHARE_STEPS = np.array([0.005, 0.02, 0.05, 0.1, 0.2, 0.35, 0.6, 0.9])
COUNT_STEPS = np.array([2, 4, 8, 16, 32, 64, 128, 512], dtype=float)
LENGTH_STEPS = np.array([2, 3, 4, 5, 6, 8, 12, 20], dtype=float)
STEPS = [*[SHARE_STEPS] * 6, COUNT_STEPS, LENGTH_STEPS]
N_MEASURES, N_STEPS = len(STEPS), len(SHARE_STEPS) + 1


def measures(raw: bytes, words: list[bytes]) -> tuple[float, ...]:
    """Shares of capitals, digits, symbols and punctuation; of words like the one before; of repeated words; counts.

    ``raw`` is the UTF-8 text and ``words`` its words.
    """
    n, size = len(words), max(1, len(raw))
    if not n:
        return (0.0,) * N_MEASURES
    kinds = raw.translate(KINDS)
    return (kinds.count(b"U") / size, kinds.count(b"d") / size, kinds.count(b"s") / size, kinds.count(b"p") / size,
            sum(map(eq, words, words[1:])) / n, 1 - len(set(words)) / n, n, size / n)


def steps(values: np.ndarray) -> np.ndarray:
    """Feature numbers of rows of ``measures``: for each measure the step it lies on."""
    return np.column_stack([np.searchsorted(edges, values[:, k], side="right") + k * N_STEPS
                            for k, edges in enumerate(STEPS)]) if len(values) else np.zeros((0, N_MEASURES), int)
