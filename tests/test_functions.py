"""Column expressions against the JVM behaviour they reproduce."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.functions import decode_utf8, parse_record, split_words, two_decimals, two_decimals_exact

# Java String.split(" "): split at every space, then drop trailing empty strings.
def java_split(line):
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    if line == "":
        return [""]
    return parts


JAVA_LITERAL = re.compile(
    r"[+-]?(?:NaN|Infinity|(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)")
CONTROLS = "".join(chr(i) for i in range(0x21))


def reference_parse(line):
    """Brute-force record parser written from the rules, not from the Spark code."""
    if line is None or "," not in line:
        return (None, None, "no_comma")
    left, right = line.split(",", 1)
    ident, literal = left.strip(CONTROLS), right.strip(CONTROLS)
    if not JAVA_LITERAL.fullmatch(literal):
        return (None, None, "bad_amount")
    if literal.lstrip("+-") not in ("NaN", "Infinity") and literal[-1] in "fFdD":
        literal = literal[:-1]
    if re.match(r"[+-]?0[xX]", literal):
        value = float.fromhex(literal)
    else:
        value = float(literal)
    if math.isnan(value) or math.isinf(value):
        return (None, None, "non_finite")
    return (ident, value, None)


def test_split_words_cases(spark):
    cases = {"a b a": ["a", "b", "a"], "a  b": ["a", "", "b"], " a": ["", "a"], "a b  ": ["a", "b"],
             "": [""], "   ": [], "a\tb": ["a\tb"], "A a,": ["A", "a,"], "a b \r": ["a", "b", "\r"]}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.w for r in df.select("line", split_words("line").alias("w")).collect()}
    assert got == cases


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "b", " ", "\t", "é", ","]), max_size=12),
                min_size=1, max_size=40))
def test_split_words_matches_java_split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.w for r in df.select(split_words("line").alias("w")).collect()]
    assert got == [java_split(x) for x in lines]


PARSE_CASES = [
    "ID_00000a,10.05", "\t a , -2.5 \r", ",7", "a,1e3", "a,1.5d", "a,0x1p3", "abc", "", None, "a,", "a,abc",
    "a,1,2", "a,1_000", "a,NaN", "a,Infinity", "a,-Infinity", "a,1e400", "a,inf", "a,0X1.8P1", "a,.5", "a,5.",
    "a,1e-400", "a,2.5f", "a,+7.25", "a,+NaN", "a,1.2.3", "a, 12 ", "a,0x1p3d", "a,1E5D", "a, ", "a,1 ",
    "a,１２", "ID_00C0DE,3", "a,0x", "a,0x1", "a,.", "a,e3", "a,1e", "a,-0.0",
]


def test_parse_record_cases(spark):
    df = spark.createDataFrame([(x,) for x in PARSE_CASES], "line string")
    got = [tuple(r.r) for r in df.select(parse_record("line").alias("r")).collect()]
    assert got == [reference_parse(x) for x in PARSE_CASES]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("0123456789.eE+-xXpPdDfF, aN\t")), max_size=10),
                min_size=1, max_size=50))
def test_parse_record_matches_reference(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r.r) for r in df.select(parse_record("line").alias("r")).collect()]
    assert got == [reference_parse(x) for x in lines]


def reference_two_decimals(x):
    if x is None:
        return "null"
    text = repr(x)
    sign = "-" if text.startswith("-") else ""
    return sign + str(abs(Decimal(text)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_two_decimals(spark):
    values = [0.125, 1.005, 2.675, 1234.5, -2.5, -0.001, -0.0, 0.0, 100000.0, 1e-7, 255.15, None, 7.0, -229.39]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(two_decimals("x").alias("t")).collect()]
    assert got == [reference_two_decimals(v) for v in values]
    assert got[:4] == ["0.13", "1.01", "2.68", "1234.50"]


def test_two_decimals_exact(spark):
    df = spark.sql("select cast(x as decimal(38,18)) d from values (232.95), (-0.004), (25.8833), (0), (null) t(x)")
    assert [r.t for r in df.select(two_decimals_exact("d").alias("t")).collect()] == [
        "232.95", "-0.00", "25.88", "0.00", "null"]


def test_decode_utf8_replaces_ill_formed_subparts(spark):
    # Byte strings made up for the test: valid text around truncated and invalid sequences.
    samples = [b"ab\xff\xfecd", b"\xe2\x82", b"a\xe2\x82b", b"\xf0\x9f\x98", b"\xed\xa0\x80", b"\xc0\xaf",
               b"\xf4\x90\x80\x80", "café \t\r".encode(), b""]
    df = spark.createDataFrame([(bytearray(s),) for s in samples], "v binary")
    got = [r.s for r in df.select(decode_utf8("v").alias("s")).collect()]
    assert got == [s.decode("utf-8", errors="replace") for s in samples]


def test_ids_keep_their_inner_space_before_a_line_separator(spark):
    from tallyline.functions.records import parse_record
    ids = ["id \u0085", "id \u2028", "id \u2029"]
    lines = spark.createDataFrame([(f"\t {i} \r,1",) for i in ids], "line string")
    assert [r[0] for r in lines.select(parse_record("line")["id"]).collect()] == ids
