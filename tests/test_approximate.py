"""Sketch-based estimates against exact counts on the largest sample, within the allowed error."""

import pytest
from pyspark.sql import functions as F

from castlake.plans import analytics, insights
from castlake.sources.tables import read_tables
from support import data_dir


@pytest.fixture(scope="module")
def t(spark):
    return read_tables(spark, data_dir("sf0.1"))


def _check(pairs):
    errors = [abs(a - e) / e for a, e in pairs]
    assert all(a == e for a, e in pairs if e < 100)
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


def test_distinct_subscribers_estimate(t):
    exact = t["subscriptions"].groupBy("channel_id").agg(F.count_distinct("user_id").alias("e"))
    got = insights.approx_channel_distinct_subscribers(t).join(exact, "channel_id", "full")
    pairs = [(r.approx_subscribers, r.e) for r in got.collect()]
    assert all(a is not None and e is not None for a, e in pairs)
    _check(pairs)


def test_distinct_chatters_estimate(t):
    exact = (
        t["messages"].join(t["chats"].select("chat_id", "channel_id"), "chat_id")
        .groupBy("channel_id").agg(F.count_distinct("user_id").alias("e"))
    )
    got = insights.approx_distinct_chatters(t).join(exact, "channel_id", "full")
    pairs = [(r.approx_chatters, r.e) for r in got.collect()]
    assert all(a is not None and e is not None for a, e in pairs)
    _check(pairs)


def test_top_games_estimate(t):
    exact = {r.game_name: r.stream_count for r in analytics.popular_games(t).collect()}
    total = t["stream_games"].select("stream_id", "game_id").distinct().count()
    got = insights.approx_top_games(t).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and len(got) == min(10, len(exact))
    tenth = sorted(exact.values(), reverse=True)[len(got) - 1]
    for r in got:
        assert abs(r.approx_stream_count - exact[r.game_name]) <= 0.01 * total
        assert exact[r.game_name] >= tenth - 0.02 * total


def test_viewer_quantiles_are_exact_ranks_for_small_channels(t):
    import numpy as np
    got = {r.channel_id: r for r in insights.channel_viewer_quantiles(t).collect()}
    pdf = t["streams"].select("channel_id", "viewers").where("viewers is not null").toPandas()
    for channel, group in pdf.groupby("channel_id"):
        values = np.sort(group.viewers.values)
        r = got[channel]
        assert r.streams_with_viewers == len(values) and r.peak_viewers == values[-1]
        for q, v in ((0.5, r.median_viewers), (0.9, r.p90_viewers)):
            # the smallest value whose rank covers the fraction q
            assert v == values[max(0, int(np.ceil(q * len(values))) - 1)]
    assert set(got) == set(pdf.channel_id)
