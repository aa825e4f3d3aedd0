"""Table jobs: all-or-nothing loads and suites, exact copies, empty resets, appends and merges."""

import pytest
from pyspark.sql import functions as F

from castlake.plans import jobs
from castlake.schema import SPECS, SUBSCRIPTION_CHANGES, TABLE_ORDER
from castlake.sources import storage
from castlake.sources.tables import scan_table, write_table
from tables import platform


def _write_all(t, root):
    for name, df in t.items():
        write_table(df, root, name)


def test_load_tables_writes_everything_when_clean(spark, scratch):
    src = f"{scratch}/src"
    _write_all(platform(spark), src)
    target = f"{scratch}/target"
    assert jobs.load_tables(spark, src, target).count() == 0
    for name in TABLE_ORDER:
        assert scan_table(spark, target, name).count() == scan_table(spark, src, name).count()


def test_load_tables_writes_nothing_when_a_rule_breaks(spark, scratch):
    t = platform(spark)
    t["streams"] = t["streams"].withColumn("status", F.lit("Paused"))
    src = f"{scratch}/src"
    _write_all(t, src)
    target = f"{scratch}/target"
    findings = jobs.load_tables(spark, src, target)
    assert findings.count() == 4 and not storage.exists(spark, target)
    existing = f"{scratch}/existing"
    _write_all(platform(spark), existing)
    jobs.load_tables(spark, src, existing)
    assert scan_table(spark, existing, "streams").where("status = 'Paused'").count() == 0


def test_dump_tables_round_trip(spark, scratch):
    src = f"{scratch}/src"
    t = platform(spark)
    t["messages"] = t["messages"].unionByName(t["messages"])
    _write_all(t, src)
    counts = {r.table_name: r.n_rows for r in jobs.dump_tables(spark, src, f"{scratch}/copy").collect()}
    assert counts["messages"] == 8
    for name in TABLE_ORDER:
        a = sorted(map(tuple, scan_table(spark, src, name).collect()), key=str)
        b = sorted(map(tuple, scan_table(spark, f"{scratch}/copy", name).collect()), key=str)
        assert a == b


def test_recreate_empty_tables(spark, scratch):
    cols = jobs.recreate_empty_tables(spark, scratch).collect()
    assert len(cols) == 39
    assert ("streams", "viewers", "int", 7) in [tuple(r) for r in cols]
    for name in TABLE_ORDER:
        df = scan_table(spark, scratch, name)
        assert df.count() == 0 and df.columns == SPECS[name].column_names
    batch = platform(spark)["messages"].drop("message_id")
    numbered = jobs.append_messages(spark, scratch, batch, platform(spark))
    assert sorted(r.message_id for r in numbered.collect()) == [1, 2, 3, 4]


def test_append_messages_numbers_after_max_and_refuses_bad_batches(spark, scratch):
    t = platform(spark)
    write_table(t["messages"], scratch, "messages")
    batch = t["messages"].drop("message_id")
    numbered = jobs.append_messages(spark, scratch, batch, t)
    assert sorted(r.message_id for r in numbered.collect()) == [5, 6, 7, 8]
    assert scan_table(spark, scratch, "messages").count() == 8
    bad = batch.withColumn("chat_id", F.lit(12345))
    jobs.append_messages(spark, scratch, bad, t)
    assert scan_table(spark, scratch, "messages").count() == 8


def test_analytics_suite_publishes_all_or_nothing(spark, scratch):
    src = f"{scratch}/src"
    _write_all(platform(spark), src)
    counts = {r.query_name: r.n_rows for r in jobs.analytics_report_suite(spark, src, f"{scratch}/out", channel_name="Alpha").collect()}
    assert len(counts) == 16 and counts["channel_subscribers"] == 2
    dup = f"{scratch}/dup"
    _write_all(platform(spark, ("Alpha", "Beta", "Alpha", "Delta")), dup)
    with pytest.raises(Exception):
        jobs.analytics_report_suite(spark, dup, f"{scratch}/failed", channel_name="Alpha")
    assert not storage.exists(spark, f"{scratch}/failed")


def test_append_with_new_ids_applies_defaults_to_other_tables(spark, scratch):
    t = platform(spark)
    write_table(t["streams"], scratch, "streams")
    batch = t["streams"].drop("viewers").where("stream_id <= 2")
    numbered = jobs.append_with_new_ids(spark, scratch, "streams", batch, ["stream_title"], t)
    assert sorted((r.stream_id, r.viewers) for r in numbered.collect()) == [(5, 0), (6, 0)]
    assert scan_table(spark, scratch, "streams").count() == 6


def test_command_line_lists_every_query_family():
    from castlake.__main__ import runnable
    names = runnable()
    for name in ("top_channels", "validate_tables", "dump_tables", "gen_subscriptions", "stream_dedupe_messages"):
        assert name in names


def test_every_report_job_and_stream_runs_on_empty_tables(spark, scratch):
    from castlake.__main__ import runnable
    jobs.recreate_empty_tables(spark, scratch)
    spark.createDataFrame([], SUBSCRIPTION_CHANGES.schema).write.parquet(f"{scratch}/subscription_changes.parquet")
    skip = ("seq_", "gen_", "generate_")  # generators need parent rows to draw from
    for name, run in sorted(runnable().items()):
        if name.startswith(skip):
            continue
        assert run(spark, scratch).count() >= 0, name
