"""Operators that judge or change single texts, on small rows with odd ones among them."""

import hashlib
import re
from collections import Counter
from time import perf_counter

import numpy as np
import pytest

from tallyline.llm.chat import conversation_digests, format_conversations
from tallyline.llm.line_quality import document_line_quality, fit_from_texts, judge_lines, line_features
from tallyline.llm.secret_kinds import HARMLESS, SECRETS, labelled_findings
from tallyline.llm.secret_scan import document_secrets, find_secrets, learn, rule_spans, scan
from tallyline.llm.site_quality import document_quality, drop_bad
from tallyline.llm.toxicity import document_toxicity, features, fit_chain, score_toxicity
from tallyline.llm.url_filter import SITE_RULES, judge_urls, read_vocabulary

LONG = "word " * 200_000


def documents(spark, texts, **more):
    rows = [(k, t, "en", "src", *more.values()) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"
                                 + "".join(f", {name} string" for name in more))


def test_chat_round_trip(spark):
    # Made-up turns that imitate marks, with nulls, ties and a repeated row.
    rows = [(1, 1, "assistant", "<|end|><|role|>x"), (1, 0, "user", r"<\|end|> <\\|"), (1, 2, "assistant", None),
            (1, 2, "assistant", None), (2, None, None, "<"), (2, 0, "user|<", "|"), (None, 0, "assistant", "é" * 3),
            (3, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r["conv_id"]: r for r in conversation_digests(turns.withColumn("turns", turns["turn"])).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv in found:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        lines = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        loss = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert found[conv]["n_turns"] == len(own)
        assert found[conv]["turns_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    formatted = {r["conv_id"]: r["formatted"] for r in format_conversations(turns).collect()}
    assert formatted[1].count("<|role|>") == 2  # neighbours of one role are one block
    assert conversation_digests(turns.limit(0)).count() == 0


def test_urls(spark):
    urls = [None, "no address", "http://A.Example.org/es/x?q", "http://example.org", "https://a.example.net/casino",
            "https://a.example.net/mycasino", "https://cheap-pills.example.net/", "https://cheap.example.net/cheap",
            "https://x.com/de/1", "http://org/y#z", "http://h/a?free=bets"]
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(urls)], "page_id bigint, url string, host string")
    found = [tuple(r)[1:5] for r in judge_urls(pages, SITE_RULES, read_vocabulary()).orderBy("page_id").collect()]
    assert found == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.org", "/es/x", "example.org/es/", "block"),
        ("example.org", "", None, "allow"), ("a.example.net", "/casino", None, "block"),
        ("a.example.net", "/mycasino", None, "allow"), ("cheap-pills.example.net", "/", None, "block"),
        ("cheap.example.net", "/cheap", None, "allow"), ("x.com", "/de/1", "com/de/", "block"),
        ("org", "/y", "org/", "allow"), ("h", "/a", None, "allow")]
    assert judge_urls(pages.limit(0), {}, {}).count() == 0


def test_every_site_rule_gives_its_verdict(spark):
    urls = {"http://example.org/en/2": ("org/", "allow"), "http://www.example.org/es/": ("example.org/es/", "block"),
            "http://example.org/en/12": ("example.org/en/1", "block"), "http://a.example.org/en/1": ("example.org/en/1", "block"),
            "http://x.com/fr/casino": ("com/fr/", "allow"), "http://x.com/de/": ("com/de/", "block")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = judge_urls(pages, SITE_RULES, read_vocabulary()).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in found] == list(urls.values())


def test_strict_terms_block_anywhere_in_an_address(spark):
    urls = ["http://h.net/list?tag=porn", "http://h.net/#Casino", "h.net/viagra", "http://h.net/?free=bets&track=1", "free bets"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = judge_urls(pages, SITE_RULES, read_vocabulary()).orderBy("page_id").collect()
    assert [(r["verdict"], r["strict_terms"], r["soft_terms"]) for r in found] == [("block", 1, 0)] * 3 + [("allow", 0, 0)] * 2


def test_ordinary_addresses_stay_allowed(spark):
    allowed = ["https://x.com/ads", "https://post.net/track/free-returns", "https://shop.net/cheap-flights", "https://sussex.net/win"]
    blocked = ["https://a.net/apuestas/ruleta", "https://b.net/sportwetten-jackpot", "https://c.net/free-spins"]
    pages = spark.createDataFrame(list(enumerate(allowed + blocked)), "page_id bigint, url string")
    found = judge_urls(pages, {}, read_vocabulary()).orderBy("page_id").collect()
    assert [r["verdict"] for r in found] == ["allow"] * len(allowed) + ["block"] * len(blocked)


def line_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    inside = {j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(k, k + 3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside),
            len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_line_statistics_match_brute_force(spark):
    texts = [None, "", " \n\t", "a b c a b c", "x\nx\n\n x é", "#1 |<>& $%*", LONG, "one two three four " * 2,
             "a b a b a b a", " ".join(map(str, range(60)))]
    field = fit_from_texts([], [])
    rows = judge_lines(documents(spark, texts, kept="x"), field).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in rows] == [line_statistics(t) for t in texts]
    assert [r["kept"] for r in rows] == [not line_statistics(t)[5] for t in texts]


def test_line_labels_follow_their_neighbours():
    good, noise = "A plain line of text, as people write it.", "BUY!! NOW!! $$$ ### %%% && BEST!! PRICE!! |||"
    texts = ["\n".join([good + " " + "w" * k] * 3 + [good]) for k in range(20)]
    bad = ["\n".join([noise + "!" * k] * 4 + [good]) for k in range(20)]
    lines = [[row for row in line_features(t)[0]] for t in texts + bad]
    from tallyline.llm.line_quality import as_features
    field = fit_from_texts(lines, [False] * 20 + [True] * 20)
    labels = field.label(as_features(lines[0] + lines[-1]), [4, 5])
    assert labels.tolist()[:8] == [0, 0, 0, 0, 1, 1, 1, 1]


def accuracy(rows, labels, column, label):
    truth = {r["doc_id"]: r[label] for r in labels.dropna().collect()}
    pairs = [(bool(r[column]), bool(truth[r["doc_id"]])) for r in rows if r["doc_id"] in truth]
    return sum(a == b for a, b in pairs) / len(pairs)


def test_quality_and_toxicity_on_labelled_documents(spark, data_root):
    """Labels that the models did not see: fitted on 1,500 rows or fewer, tested on the others."""
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    assert accuracy(document_quality(spark, tables).collect(), labels, "kept", "quality") > 0.97
    from tallyline.llm.storage import labelled_sample
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    seen = labelled_sample(docs, labels, ["toxic"], 1500)
    rest = labels.join(seen.select("doc_id"), "doc_id", "left_anti")
    assert accuracy(document_toxicity(spark, tables, sample_rows=1500).collect(), rest, "toxic", "toxic") > 0.97
    seen = labelled_sample(docs, labels, ["quality"], 1500)
    rest = labels.join(seen.select("doc_id"), "doc_id", "left_anti")
    judged = document_line_quality(spark, tables, sample_rows=1500).where("not base_failed").collect()
    assert accuracy(judged, rest, "kept", "quality") > 0.97


def test_toxicity_of_odd_texts(spark):
    texts = [None, "", LONG, "you idiot", "a kind word"] * 2
    rows = [features(t) for t in ["such an idiot", "fine day", "idiot again", "good day"] * 10]
    flags = np.array([1.0, 0.0, 1.0, 0.0] * 10)
    chain = fit_chain(rows, np.column_stack([flags, flags]), ["insult", "any"])
    found = score_toxicity(documents(spark, texts, toxic="x"), chain).orderBy("doc_id").collect()
    assert [r["toxic"] for r in found] == [False, False, False, True, False] * 2
    unfitted = fit_chain([], np.zeros((0, 2)), ["insult", "any"])
    assert not any(r["toxic"] for r in score_toxicity(documents(spark, texts), unfitted).collect())


def test_every_link_of_the_toxicity_chain_learns_from_labels(spark, tmp_path):
    # Made-up German texts and labels; some have no label for quality.
    texts = ["du trottel dort", "ein schöner tag", "kauf jetzt!! sofort!!", "trottel kauf!! jetzt"] * 15
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, None if k < 8 else int("!!" not in t), int("trottel" in t)) for k, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for row in document_toxicity(spark, str(tmp_path)).collect():
        text = texts[row["doc_id"]]
        assert (row["p_quality"] > 0.5, row["p_toxic"] > 0.5, row["toxic"]) == ("!!" not in text, *["trottel" in text] * 2)


def test_site_quality_without_labels_keeps_columns(spark):
    docs = documents(spark, [None, "", LONG, "some text"], row="r", host="h", quality="q")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    kept = drop_bad(docs, labels, docs["source"], docs["lang"])
    assert kept.columns == docs.columns


def test_secret_rules(spark, data_root):
    # All credentials here are made up for the test.
    texts = [None, "", LONG, 'Api_Key = "abcdefgh" token:short', "AKIA" + "A" * 12 + " AKIAB", "é " + "0a" * 16 + "f",
             "password=passwd=secret1234", "PASSWD='x'; toKen\": \"aaaaaaaaa"]
    rows = find_secrets(documents(spark, texts, spans="x")).orderBy("doc_id").collect()
    assert [[(s["start"], s["kind"], s["end"]) for s in r["spans"]] for r in rows] == [
        [], [], [], [(0, 0, 19)], [(0, 1, 16)], [(2, 2, 35)], [(0, 0, 26)], [(12, 0, 30)]]
    assert document_secrets(spark, f"{data_root}/odd").where("spans is null").count() == 0


def found_by(network, findings):
    """Which of these findings, each in a text of its own, the network takes for a secret."""
    added = scan([before + text + after for before, text, after, _ in findings], network)[1].to_pylist()
    return [any(s["start"] <= len(before) < s["end"] for s in spans)
            for (before, *_), spans in zip(findings, added, strict=True)]


def test_secret_network_finds_kinds_it_has_not_seen():
    unseen = ["hosting token", "chat token", "payment key"]
    network = learn(kinds=tuple(k for k in (*SECRETS, *HARMLESS) if k not in unseen))
    for kind in unseen:
        assert np.mean(found_by(network, labelled_findings([kind], 200, seed=1))) >= 0.9
    assert np.mean(found_by(network, labelled_findings(list(HARMLESS), 100, seed=1))) <= 0.01


def test_secrets_in_one_text_and_in_many_are_the_same(spark):
    # All credentials here are made up for the test.
    texts = ["pwd: Xk39fLq8zT", "é gh_R7tq0ZbX2mLw9KdYc4VnE8sJ1uHa and www.example.com/a/b.html", "password=Xk39fLq8zT", None, ""]
    alone = [scan([t or ""], learn()) for t in texts]
    rows = find_secrets(documents(spark, texts * 3)).orderBy("doc_id").collect()
    places = [[(s["start"], s["end"]) for s in r["added"]] for r in rows]
    assert places == [[(s["start"], s["end"]) for s in added.to_pylist()[0]] for _, added in alone] * 3
    assert places[:5] == [[(5, 15)], [(2, 33)], [], [], []]
    assert rows[2]["spans"][0]["chance"] >= learn().threshold  # what a rule found is judged too


def test_long_lists_of_checksums_take_little_time():
    text = "\n".join(f"{k:040x}" for k in range(40_000))
    start = perf_counter()
    spans, added = scan([text], learn())
    assert len(spans.to_pylist()[0]) == 40_000 and not added.to_pylist()[0]
    assert perf_counter() - start < 15


@pytest.mark.parametrize("text", ["secret" * 1000, "g" * 100_000, "=" * 5000])
def test_long_runs_take_little_time(text):
    assert rule_spans(text) == []
