"""Table operators against brute-force versions on small rows built by the tests."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from castlake.operators.defaults import apply_defaults
from castlake.operators.ids import assign_ids, key_index, running_total
from castlake.operators.lifecycle import deactivate_stale_subscriptions, delete_users
from castlake.operators.merge import insert_if_absent, nulls_last
from castlake.schema import SPECS
from tables import platform, table


def _messages(spark, n=500, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        ts = None if rng.random() < 0.05 else dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rng.randrange(200))
        rows.append((rng.randrange(50), rng.randrange(5) + 1, rng.randrange(9) + 1, f"m{i % 13}", ts))
    rows += rows[:40]  # exact repeats
    return spark.createDataFrame(rows, SPECS["messages"].schema)


def test_assign_ids_matches_sorted_numbering(spark):
    msgs = _messages(spark)
    got = assign_ids(msgs, [F.col("timestamp").asc_nulls_last(), "message_id"], "new_id", start=5, num_partitions=7)
    pdf = got.toPandas().sort_values("new_id")
    assert list(pdf["new_id"]) == list(range(5, 5 + msgs.count()))
    expect = msgs.toPandas().sort_values(["timestamp", "message_id"], na_position="last", kind="stable")
    key = ["timestamp", "message_id"]
    assert pdf[key].astype(str).values.tolist() == expect[key].astype(str).values.tolist()


def test_assign_ids_handles_a_hot_value(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3 == 0).alias("hot"), "id")
    got = assign_ids(df, ["hot", "id"], "n", num_partitions=5).toPandas().sort_values("n")
    expect = df.toPandas().sort_values(["hot", "id"])
    assert list(got["id"]) == list(expect["id"]) and list(got["n"]) == list(range(1, 3001))


def test_running_total_matches_cumsum(spark):
    df = spark.range(0, 2000).select("id", (F.col("id") * 7 % 11).alias("v"))
    got = running_total(df, ["id"], "v", "before", num_partitions=6).toPandas().sort_values("id")
    assert (got["before"] == got["v"].cumsum() - got["v"]).all()


def test_key_index_is_dense(spark):
    df = spark.createDataFrame([(5,), (9,), (9,), (None,), (2,)], "k bigint")
    idx, k = key_index(df, "k")
    assert k == 3 and sorted((r.k, r.idx) for r in idx.collect()) == [(2, 0), (5, 1), (9, 2)]


def test_insert_if_absent_matches_brute_force(spark):
    rng = random.Random(3)
    def rows(n):
        out = []
        for _ in range(n):
            end = None if rng.random() < 0.3 else dt.datetime(2025, 1, 2, rng.randrange(5))
            out.append((rng.randrange(6), rng.randrange(4), dt.datetime(2025, 1, 1, rng.randrange(3)), end))
        return out
    target, incoming = rows(30), rows(40)
    schema = SPECS["stream_games"].schema
    got = insert_if_absent(
        spark.createDataFrame(target, schema), spark.createDataFrame(incoming, schema),
        ["stream_id", "game_id"], [F.col("started_at"), *nulls_last("ended_at")],
    ).collect()
    def first(rs):
        best = {}
        for r in sorted(rs, key=lambda r: (r[2], r[3] is None, r[3] or dt.datetime.min)):
            best.setdefault((r[0], r[1]), r)
        return best
    expect = first(incoming)
    expect.update(first(target))
    assert sorted(tuple(r) for r in got) == sorted(expect.values())


def test_apply_defaults_only_for_omitted_columns(spark):
    t = platform(spark)
    filled = apply_defaults(t["streams"].drop("viewers"), "streams")
    assert filled.columns == SPECS["streams"].column_names
    assert {r.viewers for r in filled.collect()} == {0}
    kept = apply_defaults(t["streams"], "streams")
    assert sorted(r.viewers for r in kept.collect() if r.viewers is not None) == [50, 100]
    assert sum(r.viewers is None for r in kept.collect()) == 2
    chats = apply_defaults(t["chats"].drop("is_private"), "chats")
    assert {r.is_private for r in chats.collect()} == {False}


def test_delete_users_cascade_and_blockers(spark):
    t = platform(spark)
    ids = spark.createDataFrame([(5,), (4,), (1,), (1,), (77,)], "user_id bigint")
    result = delete_users(t, ids)
    report = {r.user_id: (r.outcome, r.channels_deleted) for r in result.report.collect()}
    assert report == {5: ("deleted", 0), 4: ("deleted", 1), 1: ("blocked", 0), 77: ("absent", 0)}
    assert sorted(r.user_id for r in result.users.collect()) == [1, 2, 3]
    assert sorted(r.channel_name for r in result.channels.collect()) == ["Alpha", "Beta", "Gamma"]


def test_deactivate_stale_subscriptions(spark):
    t = platform(spark)
    subs = t["subscriptions"].unionByName(
        table(spark, "subscriptions", [
            {"subscription_id": 9, "user_id": 1, "channel_id": 10, "subscription_date": None, "subscription_status": "odd"},
        ])
    )
    subs = subs.unionByName(subs.where(F.col("subscription_id") == 1))
    got = {r.subscription_id: r.subscription_status for r in deactivate_stale_subscriptions({"subscriptions": subs}, "2024-08-31").collect()}
    assert got == {1: "Inactive", 2: "Inactive", 3: "Active", 4: "Inactive", 9: "odd"}


def test_key_index_dense_and_sparse_paths_agree(spark):
    from castlake.operators.ids import index_keys
    dense = index_keys(spark.createDataFrame([(3,), (4,), (5,), (5,), (None,)], "k bigint"), "k")
    sparse = index_keys(spark.createDataFrame([(3,), (40,), (500,), (500,)], "k bigint"), "k")
    assert dense.first == 3 and dense.table is None and dense.size == 3
    assert sparse.first is None and sparse.size == 3
    numbers = spark.range(3).withColumnRenamed("id", "i")
    assert sorted(tuple(r) for r in dense.key_of(numbers, "i", "k").collect()) == [(0, 3), (1, 4), (2, 5)]
    assert sorted(tuple(r) for r in sparse.key_of(numbers, "i", "k").collect()) == [(0, 3), (1, 40), (2, 500)]
    keys = spark.createDataFrame([(40,), (500,)], "k bigint")
    assert sorted(tuple(r) for r in sparse.index_of(keys, "k", "i").collect()) == [(40, 1), (500, 2)]
    assert sorted(tuple(r) for r in sparse.head(spark, 2, "i", "k").collect()) == [(0, 3), (1, 40)]
    assert sorted(tuple(r) for r in dense.head(spark, 5, "i", "k").collect()) == [(0, 3), (1, 4), (2, 5)]


def test_parent_draws_cover_sparse_keys(spark):
    from castlake.plans.generate_sequential import draw_parent, id_range
    parents = spark.createDataFrame([(7,), (70,), (700,)], "chat_id bigint")
    drawn = draw_parent(id_range(spark, 600, "message_id"), parents, "chat_id", "chat_id", 1, "chat", "message_id")
    counts = {r.chat_id: r["count"] for r in drawn.groupBy("chat_id").count().collect()}
    assert set(counts) == {7, 70, 700} and min(counts.values()) > 150
