"""Generator properties: sizes, ranges, uniqueness, zero rule violations and layout-free output."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from castlake.plans import generate_sequential as S
from castlake.plans.datasets import sampled_tables, sequential_tables

AS_OF = "2025-06-15T12:00:00"


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def sampled(spark):
    return sampled_tables(spark, scale=0.002, seed=3, as_of=AS_OF)


@pytest.fixture(scope="module")
def sequential(spark):
    return sequential_tables(spark, scale=0.0005, seed=3, as_of=AS_OF)


def test_sequential_ranges(spark):
    users = S.seq_users(spark, 3000, seed=1, as_of=AS_OF)
    days = users.select(F.datediff(F.lit(dt.datetime.fromisoformat(AS_OF)), "registration_date").alias("d"))
    lo, hi = days.agg(F.min("d"), F.max("d")).first()
    assert lo == 0 and hi == 365
    games = S.seq_games(spark, 10).collect()
    assert [g.genre for g in games[:5]] == ["Adventure", "Puzzle", "RPG", "Strategy", "Action"]


def test_seq_stream_games_is_a_full_product_of_two_samples(spark, sequential):
    streams = S.seq_streams(sequential["channels"], 200, seed=1, as_of=AS_OF)
    games = S.seq_games(spark, 30)
    sg = S.seq_stream_games(streams, games, 12, 7, seed=1, as_of=AS_OF)
    assert sg.count() == 84 and sg.select("stream_id", "game_id").distinct().count() == 84
    assert sg.select("stream_id").distinct().count() == 12 and sg.select("game_id").distinct().count() == 7


def test_sampled_values_within_the_year(sampled):
    t = sampled
    start, end = dt.datetime(2025, 1, 1), dt.datetime.fromisoformat(AS_OF)
    for name, col in [("users", "registration_date"), ("streams", "start_datetime"), ("messages", "timestamp"),
                      ("subscriptions", "subscription_date"), ("stream_games", "started_at")]:
        lo, hi = t[name].agg(F.min(col), F.max(col)).first()
        assert start <= lo and hi <= end, name
    hours = t["streams"].select(F.timestamp_diff("MINUTE", "start_datetime", "end_datetime").alias("m"))
    assert {r.m for r in hours.distinct().collect()} <= {60 * h for h in range(1, 9)}
    pw = t["users"].select(F.length("password").alias("n")).agg(F.min("n"), F.max("n")).first()
    assert 8 <= pw[0] and pw[1] <= 16
    assert t["chats"].where(~F.col("chat_rules").startswith("Rules for channel ")).count() == 0
