"""Every query with a SQL statement of its result gives the same rows as that SQL in DuckDB.

Run over a regular sample and over the odd sample, whose tables carry
nulls, repeated rows and repeated keys.
"""

import pytest

from castlake.plans import jobs, reports
from castlake.plans.reference_sql import available, reference_sql
from castlake.streaming import floods, live_counts
from support import data_dir
from support import assert_same_rows, duck

RUNS = {
    "assign_ids": jobs.run_assign_ids,
    "load_tables": jobs.run_load_tables,
    "dump_tables": jobs.run_dump_tables,
    "analytics_report_suite": jobs.run_analytics_report_suite,
    "deactivate_stale_subscriptions": jobs.run_deactivate_stale_subscriptions,
    "archive_old_messages": jobs.run_archive_old_messages,
    "stream_channel_message_counts": live_counts.run_channel_message_counts,
    "stream_chat_avg_message_length": live_counts.run_chat_avg_message_length,
    "stream_channel_subscriber_counts": live_counts.run_channel_subscriber_counts,
    "stream_hourly_chat_volume": live_counts.run_hourly_chat_volume,
    "stream_dedupe_messages": live_counts.run_dedupe_messages,
    "stream_flood_alerts": floods.run_flood_alerts,
    "apply_subscription_changes": jobs.run_apply_subscription_changes,
    "merge_duplicate_accounts": jobs.run_merge_duplicate_accounts,
}

NAMES = [n for n in available() if n in RUNS or hasattr(reports, n)]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, sample):
    root = data_dir(sample)
    run = RUNS.get(name) or getattr(reports, name)
    expected = duck(root).sql(reference_sql(name)).df()
    assert_same_rows(run(spark, root), expected)


def test_every_analytics_query_has_reference_sql():
    assert set(jobs.ANALYTICS_SUITE) <= set(NAMES)
