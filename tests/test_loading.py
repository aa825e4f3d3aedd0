"""Row-by-row loading: the chosen rows equal those of a plain loop, and nothing is lost."""

import random

import pytest

from castlake.operators import choosing
from castlake.plans import loading
from tables import d, platform, table


def one_after_another(claims):
    """The rule that each rank breaks, by a plain loop."""
    taken, out = set(), {}
    for rank, held in sorted(claims.items()):
        out[rank] = not any(h in taken for h in held)
        if out[rank]:
            taken |= set(held)
    return out


@pytest.mark.parametrize("few", [0, 100_000])
def test_rounds_and_loop_choose_the_same_rows(spark, few):
    rng = random.Random(few)
    claims = {r: [("email", str(rng.randrange(25))), ("login", str(rng.randrange(40)))] for r in range(120)}
    claims |= {200 + i: [("email", f"chain{i // 2}"), ("login", f"chain{(i + 1) // 2}")] for i in range(12)}
    rows = [(r, rule, value) for r, held in claims.items() for rule, value in held]
    got = choosing.choose_in_order(spark.createDataFrame(rows, "rank long, rule string, value string"), few).collect()
    assert len(got) == len(claims)
    assert {r.rank: r.broken is None for r in got} == one_after_another(claims)


def dirty(spark):
    t = platform(spark)
    t["users"] = table(spark, "users", [
        {"user_id": 1, "email": "a", "login": "x"},
        {"user_id": 2, "email": "a", "login": "y"},  # shares an email with user 1
        {"user_id": 3, "email": "b", "login": "y"},  # shares a login with user 2, who is not loaded
        {"user_id": 4, "email": None, "login": "z"},
        {"user_id": 5, "email": "c", "login": "z"},
    ])
    t["channels"] = table(spark, "channels", [
        {"channel_id": 10, "user_id": 1}, {"channel_id": 20, "user_id": 2}, {"channel_id": 30, "user_id": 3},
        {"channel_id": 40, "user_id": 3}, {"channel_id": 50, "user_id": 5},
    ])
    sent = [{"message_id": i, "chat_id": c, "user_id": u} for i, c, u in ((1, 100, 1), (2, 200, 1), (3, 100, 4), (4, 100, 99))]
    t["messages"] = table(spark, "messages", sent).unionByName(table(spark, "messages", sent[:1])).unionByName(table(spark, "messages", sent[:1]))
    link = {"stream_id": 1, "game_id": 1, "started_at": d("2025-01-01")}
    t["stream_games"] = table(spark, "stream_games", [
        link | {"ended_at": None}, link | {"ended_at": d("2025-01-02")}, link | {"ended_at": d("2025-01-03")},
        {"stream_id": 3, "game_id": 3, "started_at": d("2025-01-01"), "ended_at": None},
    ])
    return t


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_very_many_copies_of_a_row_are_all_kept(spark):
    rows = spark.createDataFrame([(1, 25_000), (2, 0), (3, 1)], "id long, n long")
    counts = {r.id: r["count"] for r in loading._repeated(rows, "n").groupBy("id").count().collect()}
    assert counts == {1: 25_000, 3: 1}
