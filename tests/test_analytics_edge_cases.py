"""The analytics queries on hand-made tables, including row order where it is part of the result."""

import pytest
from pyspark.sql import functions as F

from castlake.plans import analytics as A
from support import ordered_rows, rows
from tables import platform

AS_OF = "2024-08-31"  # six months earlier clamps to 29 February 2024


@pytest.fixture(scope="module")
def t(spark):
    return platform(spark)


@pytest.fixture(scope="module")
def dup_names(spark):
    """Gamma renamed to Alpha: two channels share a name."""
    return platform(spark, ("Alpha", "Beta", "Alpha", "Delta"))


def collect(df):
    return rows(df.toPandas())


def test_user_registrations_keeps_namesakes(t):
    assert A.user_registrations(t).count() == 5


def test_channel_owners(t):
    assert collect(A.channel_owners(t)) == sorted([("Alpha", "ann"), ("Beta", "ann"), ("Delta", "cy"), ("Gamma", "bo")])


def test_active_streams_excludes_null_status(t):
    assert collect(A.active_streams(t)) == [("s1", 100), ("s3", None)]


def test_user_subscriptions_covers_all_namesakes(t):
    got = collect(A.user_subscriptions(t, "ann"))
    assert len(got) == 3 and {r[1] for r in got} == {"Alpha"}


def test_chat_history_is_oldest_first(t):
    got = ordered_rows(A.chat_history(t, 100).toPandas())
    assert [(r[0], r[2]) for r in got] == [("hi", "ann"), ("привет", "bo")]


def test_chat_history_puts_null_times_last_and_keeps_one_copy(spark, t):
    extra = t["messages"].unionByName(
        spark.createDataFrame([(9, 100, 5, "late", None)], t["messages"].schema)
    )
    dup = extra.unionByName(extra.where(F.col("message_id") == 1))
    got = ordered_rows(A.chat_history({**t, "messages": dup}, 100).toPandas())
    assert [r[0] for r in got] == ["hi", "привет", "late"]


def test_channel_subscriber_counts_omits_empty_channels(t):
    assert collect(A.channel_subscriber_counts(t)) == [("Alpha", 3), ("Gamma", 1)]


def test_popular_games_merges_namesakes_in_order(t):
    assert ordered_rows(A.popular_games(t).toPandas()) == [("Chess", 3), ("Go", 1)]


def test_channel_total_viewers_null_sum_versus_no_row(t):
    assert collect(A.channel_total_viewers(t, "Alpha")) == [("Alpha", 150)]
    assert collect(A.channel_total_viewers(t, "Beta")) == [("Beta", None)]
    assert collect(A.channel_total_viewers(t, "Gamma")) == []


def test_channel_message_counts_rolls_chats_up(t):
    assert collect(A.channel_message_counts(t)) == [("Alpha", 3), ("Beta", 1)]


def test_chat_avg_message_length_counts_characters(t):
    assert collect(A.chat_avg_message_length(t)) == [(100, 4.0), (101, 3.0), (200, 0.0)]


def test_channel_subscribers_one_row_per_user(t):
    assert collect(A.channel_subscribers(t, "Alpha")) == [("ann",), ("ann",)]
    assert collect(A.channel_subscribers(t, "Nobody")) == []


def test_channel_subscribers_fails_on_ambiguous_name(dup_names):
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        A.channel_subscribers(dup_names, "Alpha").collect()


def test_channel_overview_no_fan_out_and_zeros_in_order(t):
    got = ordered_rows(A.channel_overview(t).toPandas())
    assert got == [("Alpha", 3, 2), ("Gamma", 1, 0), ("Beta", 0, 2), ("Delta", 0, 0)]


def test_channel_overview_merges_namesakes(dup_names):
    got = ordered_rows(A.channel_overview(dup_names).toPandas())
    assert got[0] == ("Alpha", 4, 2)


def test_multi_subscription_users_counts_rows(t):
    assert collect(A.multi_subscription_users(t)) == [(1, "ann", 2)]


def test_age_cutoffs_are_strict_and_clamp_to_month_end(t):
    assert sorted(r.subscription_id for r in A.stale_subscriptions(t, AS_OF).collect()) == [1, 4]
    assert sorted(r.message_id for r in A.old_messages(t, AS_OF).collect()) == [1, 4]


def test_top_channels_breaks_ties_by_id(t, dup_names):
    assert ordered_rows(A.top_channels(t, 3).toPandas()) == [("Alpha", 3), ("Gamma", 1), ("Beta", 0)]
    assert [r[0] for r in ordered_rows(A.top_channels(dup_names, 2).toPandas())] == ["Alpha", "Alpha"]


def test_repeated_rows_count_once(t):
    doubled = {**t, "subscriptions": t["subscriptions"].unionByName(t["subscriptions"])}
    assert collect(A.channel_subscriber_counts(doubled)) == [("Alpha", 3), ("Gamma", 1)]
    assert ordered_rows(A.top_channels(doubled, 1).toPandas()) == [("Alpha", 3)]
