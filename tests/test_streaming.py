"""Streaming counts and dedupe: restarts neither lose nor double-count, late rows and repeats handled.

Arrivals are small made-up message files written by the test, in order.
"""

import datetime as dt


from castlake.schema import SPECS
from castlake.streaming import live_counts as L
from tables import platform

T = dt.datetime(2025, 3, 1, 10, 0)


def _arrive(spark, folder, i, rows):
    spark.createDataFrame(rows, SPECS["messages"].schema).coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def _files(folder):
    return f"{folder}/part=*"


def test_counts_survive_restart_with_repeats_and_late_rows(spark, scratch):
    t = platform(spark)
    src = f"{scratch}/arrivals"
    first = [(1, 100, 1, "a", T), (2, 100, 2, "bb", T), (3, 200, 3, "ccc", T)]
    second = [(2, 100, 2, "bb", T), (4, 101, 1, "late", T - dt.timedelta(days=20)), (5, 999, 1, "orphan", T)]
    third = [(6, 100, 4, None, None), (7, 200, 1, "future", dt.datetime(2031, 1, 1))]
    _arrive(spark, src, 0, first)
    _arrive(spark, src, 1, second)
    out, ck = f"{scratch}/published", f"{scratch}/checkpoint"

    def run():
        stream = L.read_stream(spark, _files(src), "messages", max_files_per_trigger=1)
        q = L.publish_updates(L.chat_message_counts(stream), out, ck)
        q.awaitTermination()

    def counts():
        per_chat = L.read_published(spark, out, ["chat_id"], ["message_count"])
        return sorted(tuple(r) for r in L.channel_message_counts(per_chat, t["chats"], t["channels"]).collect())

    run()
    assert counts() == [("Alpha", 3), ("Beta", 1)]
    run()  # restart with nothing new: no change
    _arrive(spark, src, 2, third)
    run()
    assert counts() == [("Alpha", 4), ("Beta", 2)]


def test_hourly_volume_counts_late_and_future_rows(spark, scratch):
    src = f"{scratch}/arrivals"
    _arrive(spark, src, 0, [(1, 1, 1, "x", T), (2, 1, 1, "y", T + dt.timedelta(minutes=59))])
    _arrive(spark, src, 1, [(3, 1, 1, "z", dt.datetime(2031, 5, 5, 5, 5)), (4, 1, 1, "w", None)])
    _arrive(spark, src, 2, [(5, 1, 1, "late", T - dt.timedelta(days=29)), (1, 1, 1, "x", T)])
    out, ck = f"{scratch}/published", f"{scratch}/checkpoint"
    stream = L.read_stream(spark, _files(src), "messages", max_files_per_trigger=1)
    L.publish_updates(L.hourly_chat_volume(stream), out, ck).awaitTermination()
    got = sorted(tuple(r) for r in L.read_published(spark, out, ["chat_id", "hour_start"], ["message_count"]).collect())
    assert got == [
        (1, dt.datetime(2025, 1, 31, 10, 0), 1),
        (1, dt.datetime(2025, 3, 1, 10, 0), 2),
        (1, dt.datetime(2031, 5, 5, 5, 0), 1),
    ]


def test_dedupe_sink_writes_each_id_once_across_restarts(spark, scratch):
    src, out, ck = f"{scratch}/arrivals", f"{scratch}/clean", f"{scratch}/checkpoint"
    _arrive(spark, src, 0, [(1, 1, 1, "a", T), (1, 1, 1, "a", T), (2, 1, 1, "b", None)])
    L.dedupe_messages(L.read_stream(spark, _files(src), "messages"), out, ck).awaitTermination()
    _arrive(spark, src, 1, [(2, 1, 1, "b", None), (3, 1, 1, "c", T)])
    L.dedupe_messages(L.read_stream(spark, _files(src), "messages"), out, ck).awaitTermination()
    clean = spark.read.parquet(out)
    assert clean.count() == 3 and clean.select("message_id").distinct().count() == 3


def test_subscriber_counts_and_average_length(spark, scratch):
    t = platform(spark)
    subs_src = f"{scratch}/subs"
    rows = [tuple(r) for r in t["subscriptions"].collect()]
    spark.createDataFrame(rows + rows[:1], SPECS["subscriptions"].schema).write.parquet(f"{subs_src}/part=000")
    q = L.publish_updates(
        L.subscription_counts(L.read_stream(spark, f"{subs_src}/part=*", "subscriptions")),
        f"{scratch}/subs_out", f"{scratch}/subs_ck",
    )
    q.awaitTermination()
    per_channel = L.read_published(spark, f"{scratch}/subs_out", ["channel_id"], ["subscriber_count"])
    got = sorted(tuple(r) for r in L.channel_subscriber_counts(per_channel, t["channels"]).collect())
    assert got == [("Alpha", 3), ("Gamma", 1)]
    msg_src = f"{scratch}/msgs"
    _arrive(spark, msg_src, 0, [(1, 100, 1, "hi", T), (2, 100, 1, "привет", T), (3, 200, 1, None, T)])
    q = L.publish_updates(
        L.chat_avg_message_length(L.read_stream(spark, _files(msg_src), "messages")), f"{scratch}/len_out", f"{scratch}/len_ck"
    )
    q.awaitTermination()
    got = dict(tuple(r) for r in L.read_published(spark, f"{scratch}/len_out", ["chat_id"], ["avg_message_length"]).collect())
    assert got == {100: 4.0, 200: None}
