"""Merged accounts, applied status changes and flood alerts, on small tables made up for the tests."""

import datetime as dt
import random

import pytest

from castlake.plans import accounts, changes
from castlake.schema import SPECS
from castlake.sources import storage
from castlake.sources.tables import read_tables, scan_table, write_table
from castlake.streaming import floods
from castlake.streaming.live_counts import read_stream
from tables import d, table


def write(spark, root, **tables):
    for name, rows in tables.items():
        write_table(table(spark, name, rows), root, name)


def duplicates(spark, root):
    """Users 1 to 3 are one person with a channel; 4 and 5 own a channel each; 6 is alone."""
    write(
        spark, root,
        users=[{"user_id": i, "email": e} for i, e in enumerate(["a", "A", "a", "b", "b", "c"], 1)],
        channels=[{"channel_id": c, "user_id": u} for c, u in ((10, 3), (11, 4), (12, 5))],
        messages=[{"message_id": m, "user_id": u} for m, u in ((1, 1), (2, 2), (2, 2), (3, 2), (4, 5), (5, 99))],
        subscriptions=[{"subscription_id": 1, "user_id": 3}, {"subscription_id": 2, "user_id": 6}],
    )


def test_merged_accounts_hand_over_all_that_they_had(spark, scratch):
    duplicates(spark, f"{scratch}/old")
    report = accounts.merge_duplicate_accounts(spark, f"{scratch}/old", f"{scratch}/new")
    assert sorted(map(tuple, report.collect())) == [(2, 1, 0, 2, 0), (3, 1, 1, 0, 1)]
    new = {n: sorted(r.asDict()["user_id"] for r in t.collect()) for n, t in read_tables(spark, f"{scratch}/new", ["users", *accounts.OWNED]).items()}
    assert new == {"users": [1, 4, 5, 6], "channels": [1, 4, 5], "messages": [1, 1, 1, 1, 5, 99], "subscriptions": [1, 6]}
    assert accounts.merge_duplicate_accounts(spark, f"{scratch}/new", f"{scratch}/again").isEmpty()


def test_no_table_appears_when_publishing_merged_accounts_fails(spark, scratch, monkeypatch):
    duplicates(spark, f"{scratch}/old")

    def stop(*args):
        raise OSError("stopped for the test")

    monkeypatch.setattr(storage, "rename", stop)
    with pytest.raises(OSError):
        accounts.merge_duplicate_accounts(spark, f"{scratch}/old", f"{scratch}/new")
    assert not storage.exists(spark, f"{scratch}/new")


def test_latest_accepted_change_wins_and_others_are_set_aside(spark, scratch):
    def change(change_id, subscription, at, status):
        return {"change_id": change_id, "subscription_id": subscription, "changed_at": at and d(at), "subscription_status": status}

    log = [
        change(1, 1, "2025-02-01", "Active"), change(3, 1, "2025-03-01", "Inactive"), change(2, 1, "2025-03-01", "Active"),
        change(4, 2, "2025-02-01", "Active"), change(5, 2, "2025-02-02", None),
        change(6, 3, None, "Active"), change(7, 3, "2025-02-01", "active"), change(7, 3, "2025-02-01", "active"),
        change(8, 9, "2025-02-01", "Active"),
    ]
    subscriptions = [{"subscription_id": i, "subscription_status": s} for i, s in ((1, "Active"), (2, "Active"), (3, "Actve"), (3, "Actve"), (4, None))]
    for s in subscriptions:
        s |= {"user_id": 1, "channel_id": 1, "subscription_level": "Follower"}
    write(spark, f"{scratch}/old", subscriptions=subscriptions)
    schema = "change_id long, subscription_id long, changed_at timestamp_ntz, subscription_status string"
    spark.createDataFrame([tuple(c.values()) for c in log], schema).write.parquet(f"{scratch}/old/subscription_changes.parquet")
    got = changes.apply_subscription_changes(spark, f"{scratch}/old", f"{scratch}/new")
    expected = [(1, "Inactive"), (2, None), (3, "Actve"), (4, None)]
    assert sorted((r.subscription_id, r.subscription_status) for r in got.collect()) == expected
    rejected = spark.read.parquet(f"{scratch}/new/{changes.REJECTED}")
    assert sorted((r.change_id, r.reason) for r in rejected.collect()) == [
        (6, "no time"), (7, "status not allowed"), (7, "status not allowed"), (8, "unknown subscription"),
    ]
    spark.createDataFrame([tuple(c.values()) for c in log[::-1]], schema).write.parquet(f"{scratch}/new/subscription_changes.parquet")
    again = changes.apply_subscription_changes(spark, f"{scratch}/new", f"{scratch}/again")
    assert sorted((r.subscription_id, r.subscription_status) for r in again.collect()) == expected


def test_flood_alerts_equal_brute_force_after_every_arrival(spark, scratch):
    rng, hour, start = random.Random(4), dt.timedelta(hours=1), dt.datetime(2025, 3, 1)
    sent = [(i, i % 3, rng.choice([1, 1, 2]), "x", start + rng.randrange(60) * hour + dt.timedelta(minutes=rng.choice([0, 0, 59]))) for i in range(60)]
    sent += [(90, 1, 1, "x", None), (91, 1, 1, "x", dt.datetime(1969, 12, 31, 23)), (92, 1, 1, "x", dt.datetime(2031, 1, 1))]
    rng.shuffle(sent)
    arrived = []
    for part, rows in enumerate([sent[:20], sent[20:40] + sent[:5], sent[40:]]):
        spark.createDataFrame(rows, SPECS["messages"].schema).coalesce(1).write.parquet(f"{scratch}/in/part={part}")
        stream = read_stream(spark, f"{scratch}/in/part=*", "messages")
        floods.publish_alerts(stream, f"{scratch}/out", f"{scratch}/checkpoint", 4, 5 * hour).awaitTermination()
        arrived = list({*arrived, *rows})
        timed = [(i, u, t) for i, _, u, _, t in arrived if t]
        counts = {(i, u, t, sum(v == u and t - 5 * hour < s <= t for _, v, s in timed)) for i, u, t in timed}
        got = floods.read_alerts(spark, f"{scratch}/out").collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == {c for c in counts if c[3] >= 4}
    assert got


def test_nothing_arrived_and_nothing_alerted(spark, scratch):
    assert floods.read_alerts(spark, f"{scratch}/none").isEmpty()
    write(spark, scratch, messages=[{"message_id": 1}])
    assert floods.run_flood_alerts(spark, scratch).isEmpty()
    assert scan_table(spark, scratch, "messages").count() == 1
