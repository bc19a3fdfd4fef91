"""Brute-force Python versions of the jobs, written from their rules, for small tables."""

import math
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

JAVA_LITERAL = re.compile(
    r"[+-]?(?:NaN|Infinity|(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)")
CONTROLS = "".join(chr(i) for i in range(0x21))


def parse(line):
    if line is None or "," not in line:
        return (None, None, "no_comma")
    left, right = line.split(",", 1)
    ident, literal = left.strip(CONTROLS), right.strip(CONTROLS)
    if not JAVA_LITERAL.fullmatch(literal):
        return (None, None, "bad_amount")
    if literal.lstrip("+-") not in ("NaN", "Infinity") and literal[-1] in "fFdD":
        literal = literal[:-1]
    value = float.fromhex(literal) if re.match(r"[+-]?0[xX]", literal) else float(literal)
    if math.isnan(value) or math.isinf(value):
        return (None, None, "non_finite")
    return (ident, value, None)


def java_split(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def two_decimals(x):
    if x is None:
        return "null"
    text = repr(x)
    sign = "-" if text.startswith("-") else ""
    return sign + str(abs(Decimal(text)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def two_decimals_exact(d):
    sign = "-" if d < 0 else ""
    return sign + str(abs(d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def table(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def decoded_messages(tables_dir, name, topic="test"):
    """{(partition, offset): line} of distinct messages with a value."""
    out = {}
    for r in table(tables_dir, name):
        if r["topic"] != topic or r["value"] is None:
            continue
        out[(r["partition"], r["offset"])] = r["value"].decode("utf-8", errors="replace")
    return out


def message_records(tables_dir):
    """[(partition, offset, id, amount)] of valid records of the amount topic."""
    recs = []
    for key, line in decoded_messages(tables_dir, "amount_messages").items():
        ident, amount, error = parse(line)
        if error is None:
            recs.append((key[0], key[1], ident, amount))
    return recs


def summary(amounts):
    if not amounts:
        return (None, None, 0.0, 0, None)
    exact = sum(Decimal(repr(a)) for a in amounts)
    return (max(amounts), min(amounts), float(exact), len(amounts), float(exact / len(amounts)))


def word_counts(lines):
    c = Counter()
    for line in lines:
        c.update(java_split(line))
    return c
