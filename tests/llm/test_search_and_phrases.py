"""Ranked search and phrase mining against plain versions that look at everything."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tallyline.llm import phrases, ranked_search
from tallyline.llm.storage import stored

ODD = [None, "", " .,", "The the THE", "ß Ärger\x1c!b 日本 don't", "a,b;c\td  e\x0bf", "x" * 5000, "one two three " * 3000]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(count, seed=3):
    rng = np.random.default_rng(seed)
    words = np.array([f"w{k}" for k in range(60)])
    fixed = ["new york city", "as well as", "ab cd ef gh"]
    texts = []
    for _ in range(count):
        parts = [" ".join(rng.choice(words, int(rng.integers(1, 9)), p=np.arange(60, 0, -1) / 1830)) for _ in range(6)]
        texts.append(rng.choice([", ", " ", ". "]).join([*parts, fixed[int(rng.integers(3))], parts[0]]))
    return texts


def best_documents(documents, queries, most):
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    counts = [(d, Counter(split(t))) for d, t in documents]
    n_documents, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df, found = Counter(w for _, c in counts for w in c), []
    for query in {q for q, _ in queries}:
        terms = {w for q, t in queries if q == query for w in split(t)}
        weight = {w: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[w] + 1))) for w in terms}
        scores = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n_documents // max(1, n_terms)
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in terms if c[w])
            scores += [(-score, doc is None, doc or 0)] if score else []
        found += [(query, k + 1, None if none else d, -s) for k, (s, none, d) in enumerate(sorted(scores)[:most])]
    return sorted(found, key=str)


@pytest.mark.parametrize("terms_at_once", [1_000_000, 20])
def test_search_matches_brute_force(spark, monkeypatch, terms_at_once):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", 40)  # several shards in each task
    monkeypatch.setattr(ranked_search, "BUNDLE", 3)
    monkeypatch.setattr(ranked_search, "OWNERS", (0.02, 0.1, 0.4, 1.1))
    texts = made_up_texts(300) + ODD + ["same text"] * 20
    documents = [(None if k % 50 == 7 else k, t) for k, t in enumerate(texts)]
    queries = [(1, texts[5]), (2, texts[9] + " same"), (2, "more words w3"), (3, None), (None, "don't w7"), (5, "日本"), (6, "zzz"),
               (7, "same"), (8, "The w1 w2 w59"), (8, "The w1 w2 w59")]
    docs = spark.createDataFrame([(*d, "x") for d in documents], "doc_id bigint, text string, score string").repartition(3)
    items = spark.createDataFrame(queries, "item_id bigint, text string")
    found = ranked_search.search(docs, items, 10, terms_at_once).collect()
    assert sorted(map(tuple, found), key=str) == best_documents(documents, queries, 10)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0


def best_phrases(rows, threshold, most):
    counts, totals, within, found = Counter(), Counter(), defaultdict(int), defaultdict(list)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[a:a + size]) for size in range(1, 5) for a in range(len(words) - size + 1))
    frequent = {p: n for p, n in counts.items() if len(p) > 2 and n >= threshold}
    for (lang, *words), n in frequent.items():
        for size in range(2, len(words)):
            for a in range(len(words) - size + 1):
                part = (lang, *words[a:a + size])
                within[part] = max(within[part], n)
    for phrase, n in frequent.items():
        lang, *words = phrase
        if 100 * within[phrase] < 80 * n:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, a, b = min((2_000_000 * n // (a + b), k, a, b) for k, (a, b) in enumerate(cuts))
            found[lang].append((-score, -n, " ".join(words).encode(), a, b))
    return sorted((lang, rank, p.decode(), -n, a, b, totals[lang], -s) for lang, ranked in found.items()
                  for rank, (s, n, p, a, b) in enumerate(sorted(ranked)[:most], 1))


def test_phrases_match_brute_force(spark):
    texts = made_up_texts(900, 5) + ODD * 2
    rows = [(("en", "de", None)[k % 3], t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, n string").repartition(6)
    found = phrases.mine_phrases(docs, threshold=12, most=40).collect()
    assert sorted(map(tuple, found)) == best_phrases(rows, 12, 40)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_words_are_kept_in_short_rows_of_whole_pieces(spark):
    texts = ["one two three, " * 20_000, "four five " * 20_000, ""]
    rows = phrases.read_words(spark.createDataFrame([("en", t) for t in texts], "lang string, text string").coalesce(1)).collect()
    assert sorted(row["n"] for row in rows)[-2] <= phrases.ROW_WORDS
    assert sum(row["n"] for row in rows) == 100_000 and max(row["n"] for row in rows) == 40_000
    assert all(np.frombuffer(row["words"], "<u8")[-1] == 0 for row in rows)
    assert len({row["shard"] for row in rows}) == 1


def test_phrases_are_counted_in_blocks_of_counters(spark):
    size, threshold = 2 * phrases.BLOCK, 300
    docs = spark.createDataFrame([("en", t) for t in made_up_texts(600, 7)], "lang string, text string").repartition(3)
    words = stored(phrases.read_words(docs), "words")
    nothing, everything = (phrases.packed(np.full(size // 8, bits, np.uint8)) for bits in (0, 255))
    blocks = phrases.count_phrases(words, everything, nothing, True, size, threshold)
    assert blocks.count() <= 2 * words.rdd.getNumPartitions()
    keys = [k[k != 0] for row in words.collect()
            for k in phrases.phrase_keys(np.frombuffer(row["words"], "<u8"), xxhash.xxh64_intdigest(b"en"))]
    expected = np.minimum(np.bincount(phrases.places(np.concatenate(keys), size), minlength=size), threshold)
    summed = {row["block"]: row for row in phrases.add_counts(blocks, threshold).collect()}
    found = np.concatenate([phrases.unpacked(summed[b]["counts"], np.uint16) for b in range(2)])
    marks = np.concatenate([phrases.unpacked(summed[b]["marks"]) for b in range(2)])
    assert (found == expected).all() and 0 < (expected == threshold).sum() < size
    assert (np.unpackbits(marks, bitorder="little") == (expected == threshold)).all()


def test_scans_end_once_the_longest_phrases_are_counted(spark, monkeypatch):
    scans, count = [], phrases.count_phrases
    monkeypatch.setattr(phrases, "count_phrases", lambda *args: scans.append(args) or count(*args))
    docs = spark.createDataFrame([("en", "one two three four five")] * 30, "lang string, text string").repartition(3)
    words = stored(phrases.read_words(docs), "words")
    marks = phrases.frequent_keys(words, 30)  # each length is frequent only after a whole circle
    assert len(scans) == phrases.LONGEST * phrases.SHARDS
    assert sorted((r["phrase"], r["n"]) for r in phrases.name_phrases(docs, marks, 30).where("size = 4").collect()) == [
        ("one two three four", 30), ("two three four five", 30)]


def test_a_phrase_is_frequent_only_with_all_phrases_within_it():
    keys = phrases.phrase_keys(np.arange(1, 8, dtype=np.uint64) * np.uint64(977), 5)
    counters = np.zeros(phrases.BLOCK, bool)
    counters[phrases.places(np.concatenate([keys[0][:4], keys[1][:2], keys[2]]), phrases.BLOCK)] = True
    found = phrases.frequent_places(np.packbits(counters, bitorder="little"), keys)
    assert [np.flatnonzero(places).tolist() for places in found] == [[0, 1, 2, 3], [0, 1], [0], []]
