"""Physical plan shape of the queries: JVM-only, pushed filters, top-k, no fan-out."""

import pytest

from castlake.plans import reports
from support import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


ALL = [n for n in dir(reports) if not n.startswith("_") and callable(getattr(reports, n)) and n not in ("DataFrame", "SparkSession", "DateLike", "read_tables", "scan_table")]


@pytest.mark.parametrize("name", ALL)
def test_no_python_in_query_plans(spark, root, name):
    text = plan(getattr(reports, name)(spark, root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_age_cutoff_reaches_the_scan(spark, root):
    text = plan(reports.stale_subscriptions(spark, root))
    assert "PushedFilters: [IsNotNull(subscription_date), LessThan(subscription_date,2025-06-30T00:00)]" in text


def test_top_channels_is_a_top_k(spark, root):
    assert "TakeOrderedAndProject" in plan(reports.top_channels(spark, root))


def test_channel_overview_counts_before_joining(spark, root):
    assert "Expand" not in plan(reports.channel_overview(spark, root))


def test_scans_read_only_needed_columns(spark, root):
    text = plan(reports.channel_subscriber_counts(spark, root))
    assert "ReadSchema: struct<subscription_id:bigint,channel_id:bigint>" in text


def test_hot_parents_are_counted_before_any_shuffle_by_parent(spark, root):
    import re
    text = plan(reports.channel_message_counts(spark, root))
    assert re.search(r"hashpartitioning\(chat_id#\d+L, message_id#\d+L", text)
    text = plan(reports.top_channels(spark, root))
    assert re.search(r"hashpartitioning\(channel_id#\d+L, subscription_id#\d+L", text)


def test_chat_sessions_neither_copy_rows_per_count_nor_join_twice(spark, root):
    text = plan(reports.chat_sessions(spark, root)).split("Initial Plan")[-1]
    assert "Expand" not in text and text.count("Join ") == 1
