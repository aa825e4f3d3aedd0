"""Correct counts when one channel and one chat hold a third of all rows (rows made up for the test)."""

import random

import pandas as pd
import pytest

from castlake.plans import analytics, insights
from castlake.schema import SPECS
from support import rows
from tables import platform, table


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    t = platform(spark)
    subs, msgs = [], []
    for i in range(1, 3001):
        channel = 10 if i % 3 == 0 else rng.choice([20, 30, 40])
        subs.append({"subscription_id": i, "user_id": rng.randint(1, 5), "channel_id": channel})
        chat = 100 if i % 3 == 0 else rng.choice([101, 200])
        msgs.append({"message_id": i, "chat_id": chat, "user_id": rng.randint(1, 5), "message_text": "x" * (i % 7)})
    subs_df = table(spark, "subscriptions", subs)
    msgs_df = table(spark, "messages", msgs)
    # repeats of the hot rows
    t["subscriptions"] = subs_df.unionByName(subs_df.where("channel_id = 10 and subscription_id % 2 = 0"))
    t["messages"] = msgs_df.unionByName(msgs_df.where("chat_id = 100 and message_id % 2 = 0"))
    return t, pd.DataFrame(subs), pd.DataFrame(msgs)


def test_subscriber_counts_under_skew(spark, skewed):
    t, subs, _ = skewed
    names = {10: "Alpha", 20: "Beta", 30: "Gamma", 40: "Delta"}
    expect = subs.groupby("channel_id").size()
    got = dict(rows(analytics.channel_subscriber_counts(t).toPandas()))
    assert got == {names[c]: n for c, n in expect.items()}
    top = rows(analytics.top_channels(t, 1).toPandas())
    assert top == [("Alpha", 1000)]


def test_message_counts_under_skew(spark, skewed):
    t, _, msgs = skewed
    chat_channel = {100: "Alpha", 101: "Alpha", 200: "Beta"}
    expect = msgs.assign(name=msgs.chat_id.map(chat_channel)).groupby("name").size()
    assert dict(rows(analytics.channel_message_counts(t).toPandas())) == dict(expect)
    lengths = msgs.assign(n=msgs.message_text.str.len()).groupby("chat_id").n.mean()
    got = dict(rows(analytics.chat_avg_message_length(t).toPandas()))
    assert got.keys() == set(lengths.index) and all(abs(got[k] - lengths[k]) < 1e-9 for k in got)


def test_dashboard_under_skew(spark, skewed):
    t, subs, msgs = skewed
    got = {r.channel_id: r for r in insights.channel_dashboard(t).collect()}
    assert got[10].subscription_count == (subs.channel_id == 10).sum()
    assert got[10].distinct_subscribers == subs[subs.channel_id == 10].user_id.nunique()
    assert got[10].message_count == msgs.chat_id.isin([100, 101]).sum()
