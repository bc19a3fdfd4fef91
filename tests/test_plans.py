"""Named jobs against DuckDB reference SQL and brute-force Python, on small and odd tables."""

import math
import os
from collections import defaultdict

import duckdb
import pytest

from tallyline.plans import amounts, messages, words
from tests import reference as R

ORACLES = {
    "amount_summary": (amounts.amount_summary, amounts.AMOUNT_SUMMARY_SQL),
    "amount_summary_partition_top": (amounts.amount_summary_partition_top, amounts.AMOUNT_SUMMARY_PARTITION_TOP_SQL),
    "amount_summary_per_batch": (amounts.amount_summary_per_batch, amounts.AMOUNT_SUMMARY_PER_BATCH_SQL),
    "amount_summary_running": (amounts.amount_summary_running, amounts.AMOUNT_SUMMARY_RUNNING_SQL),
    "top_records_merge": (amounts.top_records_merge, amounts.TOP_RECORDS_MERGE_SQL),
    "top_records_running": (amounts.top_records_running, amounts.TOP_RECORDS_RUNNING_SQL),
    "summary_report": (amounts.summary_report, amounts.SUMMARY_REPORT_SQL),
    "amount_summary_resume_from_lists": (amounts.amount_summary_resume_from_lists,
                                         amounts.AMOUNT_SUMMARY_RESUME_FROM_LISTS_SQL),
    "record_parse": (messages.record_parse, messages.RECORD_PARSE_SQL),
    "tokenize": (words.tokenize, words.TOKENIZE_SQL),
    "word_count_per_batch": (words.word_count_per_batch, words.WORD_COUNT_PER_BATCH_SQL),
    "word_count_running": (words.word_count_running, words.WORD_COUNT_RUNNING_SQL),
    "word_report": (words.word_report, words.WORD_REPORT_SQL),
    "counts_view_select": (words.counts_view_select, words.COUNTS_VIEW_SELECT_SQL),
    "ranked_file_totals": (words.ranked_file_totals, words.RANKED_FILE_TOTALS_SQL),
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def duck(tables_dir):
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, tables, name):
    job, sql = ORACLES[name]
    df = job(spark, tables)
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    rel = duck(tables).execute(sql)
    assert df.columns == [c[0] for c in rel.description]
    expected = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert got == expected


def test_message_decode(spark, tables):
    got = {(r.partition, r.offset): r.line for r in messages.message_decode(spark, tables).collect()}
    assert got == R.decoded_messages(tables, "amount_messages")


def test_topic_summaries_and_top(spark, tables):
    recs = R.message_records(tables)
    expected = R.summary([a for *_, a in recs])
    for job in (amounts.amount_summary_merge,):
        row = tuple(job(spark, tables).first())
        assert row[:2] == expected[:2] and row[3] == expected[3]
        assert math.isclose(row[2], expected[2], rel_tol=1e-12)
    top = sorted(recs, key=lambda r: (-r[3], r[0], r[1]))[:5]
    got = [(r.rank, r.id, r.amount) for r in amounts.top_records(spark, tables).orderBy("rank").collect()]
    assert got == [(i + 1, r[2], r[3]) for i, r in enumerate(top)]
    snap = amounts.amount_snapshot(spark, tables).orderBy("rank").collect()
    assert [(r.rank, r.id, r.amount) for r in snap] == got
    assert all(r.cnt == expected[3] and r.max_amount == expected[0] for r in snap)
    payload = {(r.key, r.pos): r.value for r in amounts.top_list_payload(spark, tables).collect()}
    assert payload == {**{("poc:top5:name", i): r[2] for i, r in enumerate(top)},
                       **{("poc:top5:value", i): R.two_decimals(r[3]) for i, r in enumerate(top)}}


def test_summary_list_payload(spark, tables):
    from decimal import Decimal
    amounts_ = [a for *_, a in R.message_records(tables)]
    exact = sum(Decimal(repr(a)) for a in amounts_)
    values = [R.two_decimals(max(amounts_)), R.two_decimals(min(amounts_)), R.two_decimals_exact(exact),
              str(len(amounts_)), R.two_decimals_exact(exact / len(amounts_))]
    got = {(r.key, r.pos): r.value for r in amounts.summary_list_payload(spark, tables).collect()}
    assert got == {**{("poc:agg:name", i): n for i, n in enumerate(["max", "min", "sum", "cnt", "avg"])},
                   **{("poc:agg:value", i): v for i, v in enumerate(values)}}


def test_summary_per_id(spark, tables):
    by_id = defaultdict(list)
    for _, _, ident, amount in R.message_records(tables):
        by_id[ident].append(amount)
    got = {r.id: tuple(r)[1:] for r in amounts.amount_summary_per_id(spark, tables).collect()}
    assert set(got) == set(by_id)
    for ident, values in by_id.items():
        exp = R.summary(values)
        assert got[ident][:2] == exp[:2] and got[ident][3] == exp[3]
        assert math.isclose(got[ident][2], exp[2], rel_tol=1e-12, abs_tol=1e-9)


def test_summary_report(spark, tables):
    from decimal import Decimal
    rows = sorted(R.table(tables, "amount_files"), key=lambda r: (r["modified_at"], r["path"], r["line_no"]))
    recs = [(i, *R.parse(r["line"])) for i, r in enumerate(rows)]
    valid = [(i, ident, a) for i, ident, a, e in recs if e is None]
    exact = sum(Decimal(repr(a)) for *_, a in valid)
    top = sorted(valid, key=lambda r: (-r[2], r[0]))[:5]
    expected = [f"max: {R.two_decimals(max(a for *_, a in valid))}",
                f"min: {R.two_decimals(min(a for *_, a in valid))}",
                f"sum: {R.two_decimals_exact(exact)}", f"cnt: {len(valid)}",
                f"avg: {R.two_decimals_exact(exact / len(valid))}", "top5:"]
    expected += [f"\t{ident}: {R.two_decimals(a)}" for _, ident, a in top]
    got = [r.line for r in amounts.summary_report(spark, tables).orderBy("line_no").collect()]
    assert got == expected


def test_resume_from_lists(spark, tables):
    from decimal import Decimal
    lists = defaultdict(dict)
    for r in R.table(tables, "list_snapshot"):
        lists[r["key"]][r["pos"]] = r["value"]
    vals = lists["poc:agg:value"]
    rows = sorted(R.table(tables, "amount_files"), key=lambda r: (r["modified_at"], r["path"], r["line_no"]))
    new = [R.parse(r["line"]) for r in rows]
    new = [(ident, a) for ident, a, e in new if e is None]
    old_top = [(lists["poc:top5:name"][p], float(lists["poc:top5:value"][p])) for p in sorted(lists["poc:top5:name"])]
    cands = [(-a, 0, i, ident, a) for i, (ident, a) in enumerate(old_top)] + \
            [(-a, 1, i, ident, a) for i, (ident, a) in enumerate(new)]
    top = sorted(cands)[:5]
    cnt = int(vals[3]) + len(new)
    total = Decimal(vals[2]) + sum(Decimal(repr(a)) for _, a in new)
    got = amounts.amount_summary_resume_from_lists(spark, tables).orderBy("rank").collect()
    assert [(r.id, r.amount) for r in got] == [(c[3], c[4]) for c in top]
    assert got[0].cnt == cnt and math.isclose(got[0].sum_amount, float(total), rel_tol=1e-12)
    assert got[0].max_amount == max(float(vals[0]), max(a for _, a in new))
    assert got[0].min_amount == min(float(vals[1]), min(a for _, a in new))


def test_topic_word_jobs(spark, tables):
    counts = R.word_counts(R.decoded_messages(tables, "text_messages").values())
    file_counts = R.word_counts(r["line"] for r in R.table(tables, "text_files"))
    hashes = {r.field: int(r.value) for r in words.word_hash_payload(spark, tables).collect()}
    assert hashes == dict(counts)
    merged = {r.word: r.cnt for r in words.word_count_merge(spark, tables).collect()}
    assert merged == dict(counts + file_counts)
    top = [(r.word, r.cnt) for r in words.top_words(spark, tables).orderBy("rank").collect()]
    assert top == sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:5]
    initial = {r["field"]: int(r["value"]) for r in R.table(tables, "hash_snapshot")
               if r["key"] == "words:count" and r["value"].isascii() and r["value"].isdigit()}
    resumed = {r.word: r.cnt for r in words.word_totals_resume_from_hash(spark, tables).collect()}
    expected = dict(counts)
    for w, c in initial.items():
        expected[w] = expected.get(w, 0) + c
    assert resumed == expected
    total = sum(counts.values())
    heavy = {r.word: r.cnt for r in words.heavy_hitter_words_approx(spark, tables).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * total} <= set(heavy)
    assert all(counts[w] >= 0.9 * 0.001 * total and abs(c - counts[w]) <= 0.1 * 0.001 * total for w, c in heavy.items())
    est = words.distinct_word_count_approx(spark, tables).first().distinct_words
    assert abs(est - len(counts)) <= 0.05 * len(counts)


def test_text_messages_validate(spark, tables):
    per = defaultdict(lambda: defaultdict(int))
    seen = {}
    for r in R.table(tables, "text_messages"):
        if r["topic"] != "test":
            continue
        per[r["partition"]]["rows"] += 1
        seen[(r["partition"], r["offset"])] = r["value"]
    for (p, _), v in seen.items():
        d = per[p]
        d["messages"] += 1
        if v is None:
            d["null_values"] += 1
            continue
        try:
            v.decode("utf-8")
        except UnicodeDecodeError:
            d["invalid_utf8"] += 1
        line = v.decode("utf-8", errors="replace")
        d["empty_lines"] += line == ""
        d["blank_lines"] += line != "" and set(line) == {" "}
        d["tokens"] += len(R.java_split(line))
    got = {r.partition: r for r in messages.text_messages_validate(spark, tables).collect()}
    assert set(got) == set(per)
    for p, d in per.items():
        r = got[p]
        assert (r.rows, r.messages, r.copies) == (d["rows"], d["messages"], d["rows"] - d["messages"])
        assert (r.null_values, r.invalid_utf8, r.empty_lines, r.blank_lines, r.tokens) == (
            d["null_values"], d["invalid_utf8"], d["empty_lines"], d["blank_lines"], d["tokens"])


def test_amount_messages_validate_writes_and_reruns(spark, tables, scratch):
    out = os.path.join(scratch, "validate")
    first = {(r.partition, r.status): r.cnt for r in messages.amount_messages_validate(spark, tables, out).collect()}
    again = {(r.partition, r.status): r.cnt for r in messages.amount_messages_validate(spark, tables, out).collect()}
    assert first == again
    decoded = R.decoded_messages(tables, "amount_messages")
    expected = defaultdict(int)
    keys = {(r["partition"], r["offset"]) for r in R.table(tables, "amount_messages") if r["topic"] == "test"}
    for key in keys:
        status = "null_value" if key not in decoded else (R.parse(decoded[key])[2] or "valid")
        expected[(key[0], status)] += 1
    assert first == dict(expected)
    assert spark.read.parquet(f"{out}/records").count() == sum(v for (p, s), v in first.items() if s == "valid")
    assert spark.read.parquet(f"{out}/quarantine").count() == sum(v for (p, s), v in first.items() if s != "valid")


def test_amount_messages_validate_replaces_its_default_outputs(spark, tables):
    from tallyline.session import checkpoint_root
    expected = messages.amount_messages_validate(spark, tables).agg({"cnt": "sum"}).first()[0]
    messages.amount_messages_validate(spark, tables)
    folder = f"{checkpoint_root(spark)}/tallyline-amount-validate"
    assert spark.read.parquet(f"{folder}/records").count() + spark.read.parquet(f"{folder}/quarantine").count() == expected


def test_word_totals_per_interval(spark, tables):
    from collections import Counter

    from tallyline.plans.intervals import word_totals_per_interval
    latest, arrived = {}, defaultdict(Counter)
    decoded = R.decoded_messages(tables, "text_messages")
    times = {(r["partition"], r["offset"]): r["timestamp"] for r in R.table(tables, "text_messages") if r["topic"] == "test"}
    for key in sorted(times):
        latest[key[0]] = max(latest.get(key[0], times[key]), times[key])
        if key in decoded:
            arrived[int(latest[key[0]].timestamp() // 5)].update(R.word_counts([decoded[key]]))
    expected, totals = [], Counter()
    busy = [interval for interval, counts in arrived.items() if counts]
    for interval in range(min(busy), max(busy) + 1):
        totals.update(arrived.get(interval, {}))
        changed = arrived.get(interval) or {None: 0}
        expected += [(interval, w, totals[w] if w is not None else None, w is None) for w in changed]
    rows = word_totals_per_interval(spark, tables).selectExpr("unix_seconds(interval_start) div 5", "word", "total", "repeated")
    assert Counter(map(tuple, rows.collect())) == Counter(expected)


def test_amount_reports_per_interval(spark, tables):
    from tallyline.plans.intervals import amount_reports_per_interval
    latest, records = {}, defaultdict(list)
    times = {(r["partition"], r["offset"]): r["timestamp"] for r in R.table(tables, "amount_messages") if r["topic"] == "test"}
    valid = {(p, o): (i, a) for p, o, i, a in R.message_records(tables)}
    for key in sorted(times):
        latest[key[0]] = max(latest.get(key[0], times[key]), times[key])
        records[int(latest[key[0]].timestamp() // 5)] += [(-valid[key][1], *key, valid[key][0])] if key in valid else []
    expected, top, amounts_so_far, busy = {}, [], [], sorted(records)
    for interval, following in zip(busy, [*busy[1:], busy[-1] + 1]):
        top = sorted(top + [(r[0], interval, *r[1:]) for r in records[interval]])[:5]
        amounts_so_far += [-r[0] for r in records[interval]]
        for rank, r in enumerate(top, 1):
            expected[interval, rank] = (r[-1], -r[0], max(amounts_so_far), min(amounts_so_far), len(amounts_so_far),
                                        pytest.approx(sum(amounts_so_far)), following - interval - 1)
    rows = amount_reports_per_interval(spark, tables).selectExpr(
        "unix_seconds(interval_start) div 5", "rank", "id", "amount", "max_amount", "min_amount", "cnt", "sum_amount", "repeats")
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows.collect()} == expected


def test_trending_words_and_hash_audit(spark, tables):
    from collections import Counter
    decoded = R.decoded_messages(tables, "text_messages")
    hours = {(r["partition"], r["offset"]): int(r["timestamp"].timestamp() // 3600)
             for r in R.table(tables, "text_messages") if r["topic"] == "test"}
    counts = defaultdict(Counter)
    for key, line in decoded.items():
        counts[hours[key]].update(R.word_counts([line]))
    expected = []
    for hour, now in counts.items():
        before = counts.get(hour - 1, {})
        rises = sorted((before.get(w, 0) - n, w, n, before.get(w, 0)) for w, n in now.items() if n > before.get(w, 0))
        expected += [(hour, k, w, n, b, -r) for k, (r, w, n, b) in enumerate(rises[:5], 1)]
    found = words.trending_words_per_hour(spark, tables).selectExpr("unix_seconds(hour) div 3600", "rank", "word", "cnt",
                                                                    "prev_cnt", "rise")
    assert sorted(map(tuple, found.collect())) == sorted(expected)

    total = R.word_counts(decoded.values())
    stored = {r["field"]: r["value"] for r in R.table(tables, "hash_snapshot") if r["key"] == "words:count"}
    audit = {r.word: (r.stored, r.counted, r.status) for r in words.word_hash_audit(spark, tables).collect()}
    assert audit == {w: (stored.get(w), total.get(w, 0), "missing" if w not in stored else "extra" if w not in total else
                         "equal" if stored[w] == str(total[w]) else "differs") for w in {*stored, *total}}
