"""Judging web addresses: rules for sites first, then a weighted vocabulary.

A rule is a host with the beginning of a path (``example.org/es/``) and a
verdict.  It fits the host and its subdomains; the longest fitting rule decides.

Where no rule fits, an Aho-Corasick automaton finds the terms of the
vocabulary: strict ones in the whole address, soft ones in host and path only, so
that tracking parameters block nothing.  A hit counts only if no ASCII letter
or digit stands next to it.  One strict term blocks the address, and so do
``soft_limit`` different soft terms; all else is allowed.

Null addresses and those without ``://`` have an empty host and path, which no
rule and no soft term fits.  Null addresses are allowed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.storage import map_arrow
from tallyline.sources.tables import read_table

STRICT, SOFT = "strict", "soft"
ALLOW, BLOCK = "allow", "block"
SITE_RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}

#: Each line holds a weight, a subject and its terms in English, German, French and Spanish.
TERMS = Path(__file__).with_name("url_terms.txt")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_vocabulary(path: Path = TERMS) -> dict[str, str]:
    """Term to its weight, from lines like ``soft gambling: bet bets``.  Soft terms are innocent alone and telling together."""
    terms = {}
    for line in path.read_text(encoding="utf-8").splitlines():
        kind, _, listed = line.partition(":")
        terms |= dict.fromkeys(listed.split(), kind.split()[0] if kind else SOFT)
    return terms


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case, and the path without query and fragment."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: str, path: str, rules: Mapping[str, Sequence[str]]) -> str | None:
    """The longest rule that fits; ``rules`` lists them by host."""
    best = None
    while host:
        for rule in rules.get(host, ()):
            if path.startswith(rule[len(host):]) and (best is None or len(rule) > len(best)):
                best = rule
        host = host.partition(".")[2]
    return best


class TermCounter:
    """Finds vocabulary terms that stand on their own."""

    def __init__(self, vocabulary: Mapping[str, str]):
        self.automaton = ahocorasick.Automaton()
        for term, weight in vocabulary.items():
            self.automaton.add_word(term, (term, weight))
        if vocabulary:
            self.automaton.make_automaton()
        self.empty = not vocabulary

    def count(self, text: str) -> tuple[int, int]:
        """How many different strict and soft terms ``text`` (in lower case) has."""
        found = set()
        for last, hit in () if self.empty else self.automaton.iter(text):
            around = text[max(0, last - len(hit[0])):last - len(hit[0]) + 1] + text[last + 1:last + 2]
            if not any(c.isascii() and c.isalnum() for c in around):
                found.add(hit)
        strict = sum(weight == STRICT for _, weight in found)
        return strict, len(found) - strict


def judge_urls(pages: DataFrame, rules: Mapping[str, str], vocabulary: Mapping[str, str],
               soft_limit: int = 2) -> DataFrame:
    """``page_id, host, path, rule, verdict, strict_terms, soft_terms`` of every row of ``pages`` (``page_id, url``)."""
    by_host: dict[str, list[str]] = {}
    for rule in rules:
        by_host.setdefault(rule.partition("/")[0], []).append(rule)

    def judge(batches):
        counter = TermCounter(vocabulary)
        for batch in batches:
            rows = []
            for url, host, path in zip(*(batch.column(c).to_pylist() for c in ("url", "host", "path")), strict=True):
                rule = fitting_rule(host, path, by_host)
                strict, _ = counter.count((url or "").lower())
                _, soft = counter.count((host + path).lower())
                verdict = rules[rule] if rule else BLOCK if strict or soft >= soft_limit else ALLOW
                rows.append((rule, verdict, strict, soft))
            columns = [pa.array([r[k] for r in rows], kind)
                       for k, kind in enumerate((pa.string(), pa.string(), pa.int32(), pa.int32()))]
            known = ["page_id", "host", "path"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, known), *columns],
                                             [*known, "rule", "verdict", "strict_terms", "soft_terms"])

    host, path = host_and_path(F.col("url"))
    return map_arrow(pages.select("page_id", "url", host.alias("host"), path.alias("path")), judge,
                     "page_id bigint, host string, path string, rule string, verdict string, "
                     "strict_terms int, soft_terms int")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES, read_vocabulary())
