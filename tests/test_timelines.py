"""Reports over time: exact gaps, ties, repeated rows and long spans, made by hand or compared with plain loops."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from castlake.operators.running import running
from castlake.plans import audience, timelines
from castlake.schema import SUBSCRIPTION_CHANGES
from tables import d, table


def changes(spark, rows):
    return spark.createDataFrame([(i + 1, s, at and d(at), status) for i, (s, at, status) in enumerate(rows)], SUBSCRIPTION_CHANGES.schema)


def test_sessions_split_at_the_exact_pause(spark):
    times = ["2025-01-01 23:50", "2025-01-02 00:19:59.999999", "2025-01-02 00:49:59.999999", "2025-01-02 00:49:59.999999"]
    sent = [{"message_id": i, "chat_id": 1, "user_id": i % 2, "timestamp": d(t)} for i, t in enumerate(times)]
    messages = table(spark, "messages", sent + sent[:1] + [{"message_id": 9, "chat_id": 1, "timestamp": None}])
    got = timelines.chat_sessions(messages, dt.timedelta(minutes=30)).orderBy("started_at").collect()
    assert [(r.started_at, r.ended_at, r.message_count, r.chatter_count) for r in got] == [
        (d(times[0]), d(times[1]), 2, 2), (d(times[2]), d(times[3]), 2, 2)
    ]


def test_sessions_over_many_days_equal_a_plain_loop(spark):
    rng = random.Random(4)
    pause = dt.timedelta(hours=20)
    # some ids are repeated with other times or authors, and some rows lack an author
    rows = [(rng.randrange(250), rng.randrange(3), rng.choice([None, *range(9)]), d("2025-01-01") + dt.timedelta(hours=rng.randrange(3000))) for _ in range(400)]
    sent = [dict(zip(("message_id", "chat_id", "user_id", "timestamp"), r)) for r in rows + rows[:50]]
    expected = set()
    for chat in range(3):
        session = []
        for m, u, at in sorted(((m, u, at) for m, c, u, at in rows if c == chat), key=lambda r: r[2]) + [(0, 0, dt.datetime.max)]:
            if session and at - session[-1][2] >= pause:
                users = {x[1] for x in session} - {None}
                expected.add((chat, session[0][2], session[-1][2], len({x[0] for x in session}), len(users)))
                session = []
            session.append((m, u, at))
    # a user_id may not be null in the declared table, so the rows have a schema of their own
    messages = spark.createDataFrame([tuple(r.values()) for r in sent], "message_id long, chat_id long, user_id long, timestamp timestamp_ntz")
    got = [tuple(r) for r in timelines.chat_sessions(messages, pause).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_periods_with_repeated_statuses_ties_and_unknown_times(spark):
    log = changes(spark, [
        (1, "2025-01-01", "Active"), (1, "2025-01-05", "Active"), (1, "2025-01-09", None), (1, "2025-01-10", "Active"),
        (2, "2025-01-01", "Active"), (2, "2025-01-01", "active"),  # the later of two at one time wins
        (3, None, "Active"), (3, "2025-02-01", "Inactive"),
    ])
    got = timelines.active_periods(log.unionByName(log)).orderBy("active_from").collect()
    assert [tuple(r) for r in got] == [(1, d("2025-01-01"), d("2025-01-09")), (1, d("2025-01-10"), None)]


def test_status_at_the_time_of_a_message(spark):
    log = changes(spark, [(1, "2025-01-02", "Active"), (1, "2025-01-04", "Inactive"), (2, "2025-01-05", "Active")])
    subs = table(spark, "subscriptions", [{"subscription_id": s, "user_id": 7, "channel_id": 10} for s in (1, 2)])
    when = ["2025-01-01", "2025-01-02", "2025-01-03 12:00", "2025-01-04", "2025-02-01", None]
    sent = [{"message_id": i, "chat_id": 100, "user_id": 7, "timestamp": t and d(t)} for i, t in enumerate(when)]
    sent += [{"message_id": 8, "chat_id": 999, "user_id": 7}, {"message_id": 9, "chat_id": 100, "user_id": 8, "timestamp": d("2025-02-01")}]
    t = {"messages": table(spark, "messages", sent + sent[:2]), "chats": table(spark, "chats", [{"chat_id": 100, "channel_id": 10}]),
         "subscriptions": subs, "subscription_changes": log}
    got = {r.message_id: (r.channel_id, r.subscription_status) for r in timelines.message_subscriber_status(t).collect()}
    assert [got[i][1] for i in range(6)] == [None, "Active", "Active", "Inactive", "Active", None]
    assert got[8] == (None, None) and got[9] == (10, None) and len(got) == 8


def test_peak_counts_ends_before_starts_and_days_without_broadcasts(spark):
    streams = table(spark, "streams", [
        {"stream_id": i, "start_datetime": d(a), "end_datetime": b and d(b)} for i, (a, b) in enumerate([
            ("2025-01-01 22:00", "2025-01-02 01:00"), ("2025-01-02 01:00", "2025-01-02 02:00"),
            ("2025-01-01 23:00", "2025-01-02 00:00"), ("2025-01-05", "2025-01-04"), ("2025-01-04 06:00", None)])
    ])
    got = [tuple(r) for r in timelines.peak_live_broadcasts(streams, "2025-01-05").orderBy("day").collect()]
    day = dt.date(2025, 1, 1)
    assert got == [
        (day, 2, d("2025-01-01 23:00")), (day.replace(day=2), 1, d("2025-01-02")), (day.replace(day=3), 0, d("2025-01-03")),
        (day.replace(day=4), 1, d("2025-01-04 06:00")), (day.replace(day=5), 1, d("2025-01-05")),
    ]
    assert timelines.peak_live_broadcasts(streams, "2024-12-31").isEmpty()


def test_running_totals_equal_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(3), rng.randrange(40), rng.randrange(-5, 6)) for _ in range(300)]
    df = spark.createDataFrame(rows, "key long, at long, v long")
    for upto, within in (("peers", lambda a, b: a <= b), ("row", None)):
        got = running(df, ["key"], F.floor(F.col("at") / 7), ["at"], {"total": F.col("v")}, {"top": F.col("at")}, upto).collect()
        assert len(got) == len(rows) and all(r.top == r["at"] for r in got)
        if within:
            assert all(r.total == sum(v for k, at, v in rows if k == r.key and within(at, r["at"])) for r in got)


def test_counting_below_a_limit_equals_a_plain_loop():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 7, 64, 100):
        values = rng.integers(-9, 9, n)
        start = rng.integers(0, n + 1, 50)
        stop = np.maximum(start, rng.integers(0, n + 1, 50))
        limit = rng.integers(-11, 11, 50)
        expected = [(values[a:b] < x).sum() for a, b, x in zip(start, stop, limit)]
        assert audience.count_below(values, start, stop, limit).tolist() == expected


def test_chat_during_short_very_long_and_running_broadcasts(spark):
    rng = random.Random(8)
    first = d("2019-12-30")

    def instant(days):
        return first + dt.timedelta(hours=rng.randrange(24 * days), minutes=rng.choice([0, 0, 17]))

    sent = [(i, rng.choice([100, 100, 101, 200]), rng.randrange(9), instant(1500)) for i in range(400)]
    live = []
    for i in range(60):
        start = instant(1400)
        length = rng.choice([dt.timedelta(hours=3), dt.timedelta(days=40), dt.timedelta(days=900), dt.timedelta(0), -dt.timedelta(days=1), None])
        live.append((i, rng.choice([10, 10, 20, 30]), start, None if length is None else start + length))
    t = {
        "messages": table(spark, "messages", [dict(zip(("message_id", "chat_id", "user_id", "timestamp"), r)) for r in sent + sent[:40]]),
        "chats": table(spark, "chats", [{"chat_id": 100, "channel_id": 10}, {"chat_id": 101, "channel_id": 10}, {"chat_id": 200, "channel_id": 20}]),
        "streams": table(spark, "streams", [dict(zip(("stream_id", "channel_id", "start_datetime", "end_datetime"), r)) for r in live]),
    }
    got = {r.stream_id: (r.message_count, r.chatter_count) for r in audience.broadcast_chat_report(t).collect()}
    channel = {100: 10, 101: 10, 200: 20}
    for i, c, start, end in live:
        held = [(m, u) for m, chat, u, at in sent if channel[chat] == c and start <= at and (end is None or at < end)]
        assert got[i] == (len(held), len({u for _, u in held})), (i, start, end)
