"""Finding secrets: fixed rules, and a small character network for what the rules miss.

The rules find assigned passwords and tokens, access keys and long hexadecimal
strings.  Candidates for the network are all runs of 8 or more characters that
secrets are made of, but for plain words of up to 16 letters.  The network looks
at a candidate and at the characters around it: filters over five neighbouring
characters, the strongest answer of each, and a linear unit.  A long candidate is
seen in several views; the one most like a secret counts.

The network is fitted on labelled findings of many kinds (``secret_kinds``), so
that it judges a text in the same way whatever else is in the table.  On
findings held back, the score is turned into a probability, and the threshold is
the highest that still finds the wanted share of the secrets.  What the rules
found is judged too, which tells likely secrets from harmless ones.

All places are code points of the whole text, ends exclusive.  Null texts are
empty.  Found secrets are not stored anywhere, only their places are returned.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.linear import sigmoid
from tallyline.llm.secret_kinds import HARMLESS, SECRETS, labelled_findings
from tallyline.llm.storage import map_arrow
from tallyline.sources.tables import read_table

KINDS = ["assign", "access", "hex", "model"]
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(rb"(?<![A-Za-z0-9+/_.=-])(?![A-Z]?[a-z]{0,15}[+/_.=-]?(?![A-Za-z0-9+/_.=-]))[A-Za-z0-9+/_.=-]{8,}")
#: Bytes of hexadecimal digits as h, others as blanks: shows at once whether a text can have a long run.
RUNS = bytes(104 if chr(b) in "0123456789abcdef" else 32 for b in range(256))

AROUND, INSIDE = 12, 32  # characters of context on each side, and of the candidate in one view
WIDTH = 5
ROWS = 4096  # views judged at once
#: Classes of characters, telling for random strings; 0 is beyond the text.
CLASSES = ["", "0123456789", "aeiou", "bcdf", "ghjklmnpqrstvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "=", ":", "\"'", ".",
           "-_", "/+", "@", " \t\n\r"]
OTHER = len(CLASSES)
CLASS_OF = bytes(next((k for k, members in enumerate(CLASSES) if b and chr(b) in members), OTHER if b else 0)
                 for b in range(256))
SPAN_TYPE = "array<struct<start: bigint, kind: int, end: bigint, chance: double>>"
N_CODES = 2 * (OTHER + 1)  # the same classes again for characters inside the candidate


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of what the rules find, in order; kinds as numbers in ``KINDS``."""
    lower, found = text.lower(), []
    if any(word in lower for word in ("passw", "secret", "token", "key")):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if b"h" * 32 in text.encode().translate(RUNS):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def joined(texts: list[str]) -> tuple[bytes, np.ndarray]:
    """All texts with one byte for each code point, so far apart that no view reaches the next; and where each starts."""
    data = [t.encode("ascii", "replace").replace(b"\0", b"?") for t in texts]
    starts = np.cumsum([AROUND, *(len(d) + AROUND for d in data)])[:-1]
    gap = bytes(AROUND)
    return gap + gap.join(data) + bytes(AROUND + INSIDE), starts


def candidates(data: bytes) -> np.ndarray:
    """Start and end of every candidate, in order."""
    return np.array([m.span() for m in CANDIDATE.finditer(data)], dtype=np.int64).reshape(-1, 2)


def views(data: bytes, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each view of each candidate, and the number of the candidate."""
    count = -(-(spans[:, 1] - spans[:, 0]) // INSIDE)
    owner = np.repeat(np.arange(len(spans)), count)
    return spans[owner, 0] + INSIDE * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)), owner


def character_codes(classes: np.ndarray, first: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """A row of character codes for each view that starts at ``first`` in the candidate ``spans``."""
    at = first[:, None] + np.arange(-AROUND, INSIDE + AROUND)
    start, end = spans[:, :1], spans[:, 1:]
    codes = classes[np.minimum(at, len(classes) - 1)] + (OTHER + 1) * ((at >= start) & (at < end))
    return np.where((at >= start - AROUND) & (at < end + AROUND), codes, 0)


@dataclass
class CharacterNetwork:
    """``filters``: place in the window by character code by filter; then bias, output weights and bias."""

    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    def strongest(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest answer of each filter to each row, and where it was."""
        width = codes.shape[1] - WIDTH + 1
        answers = self.bias + sum(self.filters[k][codes[:, k:k + width]] for k in range(WIDTH))
        at = answers.argmax(axis=1)
        return np.take_along_axis(answers, at[:, None, :], axis=1)[:, 0], at

    def score(self, codes: np.ndarray) -> np.ndarray:
        parts = [np.maximum(self.strongest(codes[k:k + 512])[0], 0) @ self.out for k in range(0, len(codes), 512)]
        return np.concatenate([*parts, np.zeros(0)]) + self.out_bias

    def probability(self, codes: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale * self.score(codes) + self.shift)

    def judge(self, data: bytes, spans: np.ndarray) -> np.ndarray:
        """How likely each candidate is a secret, by its most telling view."""
        classes = np.frombuffer(data.translate(CLASS_OF), np.uint8)
        first, owner = views(data, spans)
        best = np.zeros(len(spans))
        for k in range(0, len(first), ROWS):
            part = owner[k:k + ROWS]
            np.maximum.at(best, part, self.probability(character_codes(classes, first[k:k + ROWS], spans[part])))
        return best


def fit_network(codes: np.ndarray, y: np.ndarray, *, filters: int = 16, epochs: int = 15, batch: int = 128,
                rate: float = 0.01, seed: int = 0) -> CharacterNetwork:
    """Adam on the log loss; both classes weigh the same."""
    rng = np.random.default_rng(seed)
    net = CharacterNetwork(rng.normal(0, 0.3, (WIDTH, N_CODES, filters)).astype(np.float32),
                           np.zeros(filters, np.float32), rng.normal(0, 0.3, filters), 0.0)
    theta = [net.filters, net.bias, net.out, np.zeros(1)]
    moments = [(np.zeros_like(t), np.zeros_like(t)) for t in theta]
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
            step += 1
            answers, at = net.strongest(codes[rows])
            hidden = np.maximum(answers, 0)
            wrong = weight[rows] * (sigmoid(hidden @ net.out + net.out_bias) - y[rows]) / len(rows)
            back = wrong[:, None] * net.out * (answers > 0)
            # Only the strongest place of a filter passes the error on.
            cells = [np.take_along_axis(codes[rows], at + k, axis=1) * filters + np.arange(filters) for k in range(WIDTH)]
            slope = np.stack([np.bincount(c.ravel(), back.ravel(), N_CODES * filters) for c in cells]).reshape(
                net.filters.shape)
            for t, g, (m, v) in zip(theta, (slope, back.sum(axis=0), hidden.T @ wrong, wrong.sum(keepdims=True)), moments,
                                    strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                t -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
            net.out_bias = float(theta[3][0])
    return net


def calibrate(net: CharacterNetwork, codes: np.ndarray, y: np.ndarray, recall: float) -> None:
    """Scale the scores to probabilities on held-out rows, then set the threshold that finds ``recall`` of the positives."""
    raw = net.score(codes)
    for _ in range(200):  # logistic regression on one number, by damped Newton steps
        p = sigmoid(net.scale * raw + net.shift)
        x = np.column_stack([raw, np.ones_like(raw)])
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        move = np.linalg.solve(hessian, x.T @ (p - y) + 0.1 * np.array([net.scale - 1, net.shift]))
        net.scale, net.shift = net.scale - 0.5 * move[0], net.shift - 0.5 * move[1]
    positive = np.sort(net.probability(codes[y == 1]))
    net.threshold = float(positive[int((1 - recall) * len(positive))])


@lru_cache(maxsize=4)
def learn(recall: float = 0.98, kinds: Collection[str] = (*SECRETS, *HARMLESS), each: int = 400) -> CharacterNetwork:
    """Fit on ``each`` labelled findings of all ``kinds``; every fourth is held back for calibration."""
    findings = labelled_findings(kinds, each)
    data, starts = joined([before + text + after for before, text, after, _ in findings])
    begin = starts + [len(before) for before, *_ in findings]
    spans = np.column_stack([begin, begin + [len(text) for _, text, *_ in findings]])
    first, owner = views(data, spans)
    codes = character_codes(np.frombuffer(data.translate(CLASS_OF), np.uint8), first, spans[owner])
    secret, held = np.array([float(f[3]) for f in findings])[owner], owner % 4 == 3
    net = fit_network(codes[~held], secret[~held])
    calibrate(net, codes[held], secret[held], recall)
    return net


def overlapping(found: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The range of ``spans`` (in order, apart from each other) that each of ``found`` overlaps."""
    return np.searchsorted(spans[:, 1], found[:, 0], "right"), np.searchsorted(spans[:, 0], found[:, 1], "left")


def scan(texts: list[str], net: CharacterNetwork) -> tuple[pa.Array, pa.Array]:
    """For each text the rules' findings with their chance to be secrets, and what the network adds."""
    data, starts = joined(texts)
    ruled = [rule_spans(t) for t in texts]
    counts = np.array([len(r) for r in ruled], dtype=np.int64)
    rules = np.array([s for r in ruled for s in r], dtype=np.int64).reshape(-1, 3)
    offset = np.repeat(starts, counts)
    found = rules[:, ::2] + offset[:, None]

    spans = candidates(data)
    chance = net.judge(data, spans)
    low, high = overlapping(found, spans)
    ranges = np.column_stack([low, high]).ravel()
    best = np.maximum.reduceat(np.append(chance, [0, 0]), ranges)[::2] if len(found) else np.zeros(0)
    covered = np.zeros(len(spans) + 1, dtype=np.int64)
    np.add.at(covered, low, 1)
    np.add.at(covered, high, -1)
    new = (np.cumsum(covered)[:-1] == 0) & (chance >= net.threshold)
    text_of = np.searchsorted(starts, spans[new, 0], "right") - 1
    added = spans[new] - starts[text_of][:, None]

    def lists(counts, start, kind, end, chance):
        fields = [pa.array(start), pa.array(kind, pa.int32()), pa.array(end), pa.array(chance, pa.float64())]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()),
                                        pa.StructArray.from_arrays(fields, ["start", "kind", "end", "chance"]))

    return (lists(counts, *rules.T, np.where(low < high, best, 0)),
            lists(np.bincount(text_of, minlength=len(texts)), added[:, 0], np.full(len(added), 3), added[:, 1], chance[new]))


def find_secrets(documents: DataFrame, recall: float = 0.98) -> DataFrame:
    """``doc_id, spans, added`` of every row of ``documents`` (``doc_id, text``).

    ``spans`` are the rules' findings and ``added`` the network's, which overlap
    none of them; both with the network's ``chance`` that it is a secret.
    ``recall`` is the share of secrets that the network's threshold has to find.
    """
    net = learn(recall)

    def judge(batches):
        for batch in batches:
            found = scan([t or "" for t in batch.column("text").to_pylist()], net)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", "spans", "added"])

    return map_arrow(documents.select("doc_id", "text"), judge, f"doc_id bigint, spans {SPAN_TYPE}, added {SPAN_TYPE}")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document.  Spans are written as ``kind:start:end``, joined by comma."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def written(spans):
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", count(0), count(1), count(2), F.sha2(written(F.col("spans")), 256).alias("base_sha256"),
                        written(F.concat("spans", "added")).alias("spans"))
