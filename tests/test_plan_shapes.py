"""Physical plans: pushed filters, pruned scans, map-side aggregation, top-k without full sorts, no Python."""

import pytest

from tallyline.plans import amounts, messages, words


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [
    amounts.amount_summary, amounts.amount_snapshot, amounts.amount_summary_per_id, amounts.top_records,
    amounts.amount_summary_running, amounts.top_records_running, messages.text_messages_validate,
    words.word_count_merge, words.word_report, words.word_count_running, words.top_words,
])
def test_no_python_in_plans(spark, small_tables, capsys, job):
    plan = plan_of(job(spark, small_tables), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_topic_filter_reaches_the_scan(spark, small_tables, capsys):
    plan = plan_of(amounts.amount_summary_merge(spark, small_tables), capsys)
    assert "EqualTo(topic,test)" in plan and "IsNotNull(value)" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_file_summary_reads_only_the_line(spark, small_tables, capsys):
    plan = plan_of(amounts.amount_summary(spark, small_tables), capsys)
    assert "ReadSchema: struct<line:string>" in plan


def test_top_records_use_a_top_k_sort(spark, small_tables, capsys):
    plan = plan_of(amounts.top_records(spark, small_tables), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "SortAggregate" not in plan


def test_per_file_top_limits_before_the_shuffle(spark, small_tables, capsys):
    tree = plan_of(amounts.top_records_merge(spark, small_tables), capsys).split("\n\n")[0].splitlines()
    limits = [k for k, line in enumerate(tree) if "WindowGroupLimit" in line]
    assert any("Exchange" in line for line in tree[limits[0]:limits[-1]])  # the tree lists the last step first


def test_word_counts_aggregate_map_side(spark, small_tables, capsys):
    plan = plan_of(words.top_words(spark, small_tables), capsys)
    assert "partial_count" in plan
