"""Archiving old messages: stopped at every step, nothing is lost or doubled."""

import pytest

from castlake.functions.dates import months_before
from castlake.plans import archive
from castlake.sources import storage
from castlake.sources.tables import scan_before, scan_table, write_by_month, write_table
from tables import d, table


def messages(spark):
    times = ["2024-12-31", "2025-06-29 23:59:59.999999", "2025-06-30", "2025-12-01", None, "2024-12-31"]
    rows = [{"message_id": i % 5, "timestamp": t and d(t)} for i, t in enumerate(times)]
    return table(spark, "messages", rows)


def everything(spark, root):
    moved = archive.read_archive(spark, root) if storage.exists(spark, f"{root}/{archive.ARCHIVE}") else None
    live = scan_table(spark, root, "messages")
    return sorted(r.message_id for r in (live.unionByName(moved.select(*live.columns)) if moved else live).collect())


def run(spark, root):
    return {str(r.month): r.n_rows for r in archive.archive_old_messages(spark, root, root, "2025-12-31").collect()}


def test_old_messages_move_once(spark, scratch):
    write_table(messages(spark), scratch, "messages")
    assert run(spark, scratch) == {"2024-12-01": 2, "2025-06-01": 1}
    assert sorted(r.message_id for r in scan_table(spark, scratch, "messages").collect()) == [2, 3, 4]
    assert run(spark, scratch) == {}
    assert everything(spark, scratch) == [0, 0, 1, 2, 3, 4]


@pytest.mark.parametrize("step", range(4))
def test_a_run_stopped_at_any_rename_is_completed_by_the_next(spark, scratch, monkeypatch, step):
    write_table(messages(spark), scratch, "messages")
    rename, done = storage.rename, []

    def stop_at(*args):
        if len(done) == step:
            raise OSError("stopped for the test")
        done.append(args)
        rename(*args)

    monkeypatch.setattr(storage, "rename", stop_at)
    with pytest.raises(OSError):
        run(spark, scratch)
    monkeypatch.setattr(storage, "rename", rename)
    run(spark, scratch)
    assert everything(spark, scratch) == [0, 0, 1, 2, 3, 4]
    assert sorted(r.message_id for r in scan_table(spark, scratch, "messages").collect()) == [2, 3, 4]


def test_months_after_the_cutoff_are_not_read(spark, scratch):
    rows = [{"message_id": i, "timestamp": d(f"2025-{1 + i % 12:02d}-10")} for i in range(1200)]
    write_by_month(table(spark, "messages", rows), f"{scratch}/messages.parquet", "timestamp")
    old = scan_before(spark, scratch, "messages", "timestamp", months_before("2025-09-05", 6))
    plan = old._jdf.queryExecution().executedPlan()
    assert old.count() == 200
    plan.executeCollect()
    read = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert read == 300  # January to March, though the tenth of March is after the cutoff
