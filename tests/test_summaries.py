"""Summaries and row-to-row reports over small made-up tables, with results worked out by hand."""

import datetime as dt

from castlake.plans import insights, relations
from tables import d, platform, table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_genres_count_repeated_links_once_and_list_unplayed_games(spark):
    games = [{"game_id": i, "genre": g} for i, g in ((1, "A"), (2, "A"), (3, "B"), (4, None))]
    links = [{"stream_id": s, "game_id": g} for s, g in ((1, 1), (1, 2), (2, 1), (2, 1), (3, 3))]
    t = {"games": table(spark, "games", games), "stream_games": table(spark, "stream_games", links)}
    assert _rows(insights.genre_popularity(t)) == [("A", 2, 2, 3, 2), ("B", 1, 1, 1, 1), (None, 1, 0, 0, 0)]


def test_user_activity_has_a_row_for_silent_users(spark):
    assert _rows(insights.user_activity_summary(platform(spark))) == [
        (1, "ann", 1, 2, 1, 1, d("2024-02-28 23:59:59"), d("2024-02-28 23:59:59")),
        (2, "ann", 1, 1, 1, 1, d("2024-01-01"), d("2024-01-01")),
        (3, "bo", 1, 1, 1, 2, d("2024-02-29"), d("2024-08-01")),
        (4, "cy", 1, 0, 0, 0, None, None),
        (5, "di", 0, 0, 0, 0, None, None),
    ]


def test_pairs_names_months_and_hours(spark):
    t = platform(spark)
    assert _rows(insights.repeat_subscription_pairs(t)) == [(1, 10, 2, d("2024-02-28 23:59:59"), d("2024-02-29"))]
    assert _rows(insights.namesake_usernames(t)) == [("ann", 2)]
    assert _rows(insights.monthly_channel_growth(t)) == [
        (10, dt.date(2024, 2, 1), 2, 2), (10, dt.date(2024, 8, 1), 1, 3), (30, dt.date(2024, 1, 1), 1, 1)
    ]
    assert _rows(insights.channel_peak_hour(t)) == [(10, 0, 2), (20, 0, 1)]


def test_breakdown_counts_unlisted_values_apart(spark):
    values = [
        (1, "Active", "Follower"), (1, "Active", "Follower"), (2, "Active", "Subscriber"), (3, "Inactive", "Follower"),
        (4, None, "Follower"), (5, "Cancelled", "VIP"),
    ]
    rows = [
        {"subscription_id": i, "channel_id": 10, "subscription_status": s, "subscription_level": level} for i, s, level in values
    ]
    t = {"subscriptions": table(spark, "subscriptions", rows)}
    assert _rows(insights.channel_subscription_breakdown(t)) == [(10, 1, 1, 1, 0, 2)]


def test_periods_that_only_touch_do_not_overlap(spark):
    periods = [(1, 10, 12), (1, 10, 12), (2, 11, 13), (3, 12, None), (4, 9, 9)]
    hour = lambda h: h and dt.datetime(2025, 5, 1, h)
    rows = [{"stream_id": 7, "game_id": g, "started_at": hour(a), "ended_at": hour(b)} for g, a, b in periods]
    assert _rows(relations.overlapping_games(table(spark, "stream_games", rows))) == [
        (7, 1, hour(10), hour(12), 2, hour(11), hour(13), hour(12)),
        (7, 2, hour(11), hour(13), 3, hour(12), None, hour(13)),
    ]


def test_late_messages_are_found_across_slices(spark, monkeypatch):
    monkeypatch.setattr(relations, "SLICE", 2)
    at = lambda minute: dt.datetime(2025, 5, 1, 8, minute)
    times = [at(5), at(5), dt.datetime(2031, 1, 1), None, at(9), at(4), at(9)]
    rows = [{"message_id": i, "chat_id": 1, "timestamp": x} for i, x in enumerate(times)]
    got = _rows(relations.late_messages(table(spark, "messages", rows), "2025-12-31"))
    assert got == [(1, 5, at(4), at(9), 300_000_000)]


def test_retention_takes_the_last_change_up_to_the_check(spark):
    rows = [{"subscription_id": i, "channel_id": 10, "subscription_date": d(x)} for i, x in ((1, "2025-01-31"), (2, "2025-01-05"), (3, "2025-11-01"))]
    changes = [
        (1, 1, d("2025-01-31"), "Inactive"), (2, 1, d("2025-04-30"), "Active"), (3, 1, d("2025-05-01"), "Inactive"),
        (4, 2, d("2025-01-05"), "Active"), (5, 2, d("2025-02-05"), None),
    ]
    log = spark.createDataFrame(changes, "change_id long, subscription_id long, changed_at timestamp_ntz, subscription_status string")
    got = relations.channel_retention(table(spark, "subscriptions", rows), log, 3, "2025-12-31")
    assert _rows(got) == [(10, dt.date(2025, 1, 1), 2, 1)]
