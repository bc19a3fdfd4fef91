"""Operators that compare or order documents, against brute force and exact round trips."""

import os
import re
import zlib
from collections import defaultdict
from time import perf_counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm.components import connected_components
from tallyline.llm.decontamination import TestItems, drop_contaminated, find_benchmark
from tallyline.llm.mixing import mix, take_mix
from tallyline.llm.simhash import close_pairs, drop_near_duplicates, near_duplicates
from tallyline.llm.token_files import pack, tokenize_corpus, unpack

SCHEMA = "doc_id bigint, text string, source string, copies string, digest string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    some = [" ".join(rng.choice(WORDS, n)) for n in (0, 1, 2, 3, 9, 10, 11, 40, 80, 80, 500)]
    near = some[-1].split()
    return [*some, None, "", some[7], some[7].upper(), " ".join(near[:250] + ["new"] + near[250:]), "ß Ärger\x1c!b 日本 don't"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * k + 1, t, f"s{k % 3}" if k % 5 else None, "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def small_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(bits, distance):
    """Smallest position that each of ``bits`` reaches, by plain search."""
    group = list(range(len(bits)))
    for a in range(len(bits)):
        for b in range(a):
            if (bits[a] ^ bits[b]).bit_count() <= distance and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_match_brute_force(docs, texts):
    found = near_duplicates(docs).orderBy("doc_id").collect()
    bits = [small_fingerprint(t) for t in texts]
    assert [r["bits"] % (1 << 64) for r in found] == bits
    assert [r["component_id"] for r in found] == [3 * g + 1 for g in reachable(bits, 2)]
    kept = drop_near_duplicates(docs.unionAll(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in found})
    assert drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("crowd", [2, 500])
def test_crowded_blocks_give_the_same_components(spark, distance, crowd):
    rng = np.random.default_rng(distance)
    centre = int(rng.integers(1 << 62))
    bits = sorted({centre ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for a, b, c in rng.integers(0, 64, (60, 3))})
    rows = [(b - (1 << 64) if b >> 63 else b,) for b in bits]
    roots = connected_components(close_pairs(spark.createDataFrame(rows, "bits bigint"), distance, crowd)).collect()
    root = {r["node"] % (1 << 64): r["root"] for r in roots}
    ours, theirs = defaultdict(set), defaultdict(set)
    for b, g in zip(bits, reachable(bits, distance), strict=True):
        ours[root.get(b, b)].add(b)
        theirs[g].add(b)
    assert sorted(map(sorted, ours.values())) == sorted(map(sorted, theirs.values()))


def test_rows_of_a_text_with_many_copies_are_split(spark):
    rows = spark.range(0, 60_000, 1, 8).selectExpr("id as doc_id", "if(id % 2 = 0, 'one text', concat('text ', id)) as text")
    small = {"autoBroadcastJoinThreshold": "-1", "adaptive.advisoryPartitionSizeInBytes": "20000",
             "adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {key: spark.conf.get(f"spark.sql.{key}") for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(f"spark.sql.{key}", value)
        found = near_duplicates(rows)
        assert sum(r["component_id"] == 0 for r in found.collect()) >= 30_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(f"spark.sql.{key}", value)


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(100)] + [(200, 201), (5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["node"]: r["root"] for r in found} == {**{k: 0 for k in range(101)}, 200: 200, 201: 200}


def test_benchmark_matches_brute_force(spark, docs, texts):
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, texts[10][200:400]), (2, texts[7]), (11, "new"), (4, None), (5, " ,"), (6, texts[8] + " zz"), (7, "mu mu mu")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block in (64_000_000, 100):  # all items at once, and one or two at a time
        rows = find_benchmark(docs.unionAll(docs), benchmark, 10, block).orderBy("doc_id").collect()
        assert len(rows) == 2 * len(texts)
        for row, text in zip(rows[::2], texts, strict=True):
            words, hit, names = split(text), set(), set()
            for name, item in items:
                own = split(item)
                size = min(10, len(own))
                for a in range(len(own) - size + 1 if size else 0):
                    for b in range(len(words) - size + 1):
                        if own[a:a + size] == words[b:b + size]:
                            hit.update(range(b, b + size))
                            names.add(str(name))
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(names))
            for m in row["matches"]:
                own = split(dict(items)[int(m["item_id"])])
                assert own[m["item_start"]:m["item_start"] + m["n_words"]] == words[m["start"]:m["start"] + m["n_words"]]
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {r["doc_id"] for r in rows if not r["n_hit"]}
    assert find_benchmark(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_every_item_of_a_shared_passage_has_its_longest_matches(spark, docs, texts):
    long = texts[10].split()
    own = {"a": long[100:140], "b": ["new"] + long[110:125], "c": long[:30] + long[:30], "d": ["mu"] * 12}
    benchmark = spark.createDataFrame([(k, " ".join(v)) for k, v in own.items()], "item_id string, text string")
    for block in (64_000_000, 100):  # all items at once, and one or two at a time
        for row in find_benchmark(docs, benchmark, 10, block).collect():
            words, expected = (texts[(row["doc_id"] - 1) // 3] or "").lower().split(), []
            for name, item in own.items():
                before = 0
                for b in range(len(words)):
                    def alike(a):
                        n = 0
                        while a + n < len(item) and b + n < len(words) and item[a + n] == words[b + n]:
                            n += 1
                        return n
                    size, a = max((alike(a), -a) for a in range(len(item)))
                    if size >= 10 and size != before - 1:
                        expected.append((b, size, name, -a))
                    before = size
            assert [tuple(m) for m in row["matches"]] == sorted(expected)


def test_a_large_benchmark_adds_little_to_each_slice():
    rng = np.random.default_rng(0)
    words = np.array([f"w{k}" for k in range(5000)])
    items = [(str(k), " ".join(rng.choice(words, 60))) for k in range(20_000)]
    documents = [rng.choice(words, 500).tolist() for _ in range(400)]
    documents[7][100:130] = items[19_000][1].split()[10:40]
    encoded = [[w.encode() for w in d] for d in documents]
    few, many = TestItems(items[-1000:], 10), TestItems(items, 10)
    times = []
    for known in (few, many):
        start = perf_counter()
        found = known.find(encoded)
        times.append(perf_counter() - start)
        assert found[7][0] == [{"start": 100, "n_words": 30}] and found[7][1] == ["19000"]
        assert not any(spans for k, (spans, *_) in enumerate(found) if k != 7)
    assert times[1] < 2 * times[0] + 0.5


def test_benchmark_items_without_id_count(spark, docs, texts):
    benchmark = spark.createDataFrame([(None, texts[7]), (2, "new")], "item_id bigint, text string")
    found = {r["doc_id"]: r for r in find_benchmark(docs, benchmark).collect()}[3 * 7 + 1]
    assert (found["n_hit"], found["items"], [m["item_id"] for m in found["matches"]]) == (40, [], [None])
    assert 3 * 7 + 1 not in {r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()}


def test_packed_numbers_round_trip():
    numbers = np.array([0, 255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1, 7], np.uint32)
    for n in range(len(numbers) + 1):
        assert unpack(*pack(numbers[:n]), n).tolist() == numbers[:n].tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_what_the_tokenizer_gives(docs, texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(tokenize_corpus(docs, path, 2).orderBy("doc_id").collect(), texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert tokenize_corpus(docs.limit(0), path, 2).count() == 0


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(k, "w " * int(rng.integers(1, 200)), "big" if k % 2 else f"s{k % 6}", "x", "y") for k in range(3000)]
    docs = spark.createDataFrame([*rows, (-1, None, None, "x", "y"), (-2, "only", None, "x", "y")], SCHEMA)
    found = mix(docs).collect()
    taken, sources = defaultdict(int), {}
    for r in found:
        taken[r["source"]] += r["size"] * r["copies"]
        sources[r["source"]] = (r["source_size"], r["target"])
        assert 0 <= r["copies"] <= 3
    total = sum(size for size, _ in sources.values())
    assert sum(target for _, target in sources.values()) == pytest.approx(total)
    for source, (size, target) in sources.items():
        assert target <= 3 * size and abs(taken[source] - target) <= max(2, 0.01 * target)
    assert sorted(map(tuple, mix(docs).select("doc_id", "copies").collect())) == sorted((r["doc_id"], r["copies"]) for r in found)
    assert take_mix(docs).columns == docs.columns and take_mix(docs).count() == sum(r["copies"] for r in found)
    assert mix(docs.limit(0)).count() == 0


def test_mix_of_uneven_sources_lands_near_each_target(spark, data_root):
    mixed = mix(spark.read.parquet(f"{data_root}/odd/documents.parquet"))
    for r in mixed.groupBy("source").agg({"target": "max", "*": "count"}).join(
            mixed.selectExpr("source as name", "size * copies as taken").groupBy("name").sum("taken"),
            F.col("source").eqNullSafe(F.col("name"))).collect():
        assert abs(r["sum(taken)"] - r["max(target)"]) <= 0.01 * r["max(target)"], r


def test_mix_tells_documents_without_id_apart(spark):
    big = 1 << 60
    rows = [(None if k % 3 else big + k, f"{k} " + "w " * (k % 50), f"s{k % 2}", "x", "y") for k in range(600)]
    docs = spark.createDataFrame([*rows, (None, "same", "s0", "x", "y"), (None, "same", "s1", "x", "y")], SCHEMA)
    found, taken = mix(docs).collect(), take_mix(docs).collect()
    assert len(found) == 602 and {r["doc_id"] for r in found} == {None, *(big + k for k in range(0, 600, 3))}
    for source in ("s0", "s1"):
        target, = {r["target"] for r in found if r["source"] == source}
        words = sum(len(r["text"].split()) for r in taken if r["source"] == source)
        assert abs(words - target) <= max(2, 0.01 * target)
