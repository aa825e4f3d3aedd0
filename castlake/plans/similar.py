"""Channels with similar audiences, and what to follow next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlake.operators.ids import assign_ids


def _best(scored: DataFrame, k: int) -> DataFrame:
    """The k most similar channels of each, with their rank; equal fractions go to the smaller channel id."""
    order = Window.partitionBy("channel_id").orderBy(F.desc("similarity"), "similar_channel_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _scored(pairs: DataFrame) -> DataFrame:
    """Similarity of pairs (a, b) from their sizes (a_n, b_n) and shared users."""
    union = F.col("a_n") + F.col("b_n") - F.col("shared_users")
    return pairs.select(
        F.col("a").alias("channel_id"), F.col("b").alias("similar_channel_id"), "shared_users",
        (F.col("shared_users") / union).alias("similarity"),
    )


def _in_both(regulars: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add to `shared_users` of pairs (a, b) the users with very many channels that both have."""
    a = regulars.select(F.col("channel_id").alias("a"), F.col("users").alias("a_users"))
    b = regulars.select(F.col("channel_id").alias("b"), F.col("users").alias("b_users"))
    joined = pairs.join(a, "a", "left").join(b, "b", "left")
    both = F.col("a_users").isNotNull() & F.col("b_users").isNotNull()
    more = F.when(both, F.size(F.array_intersect("a_users", "b_users"))).otherwise(0)
    return joined.withColumn("shared_users", F.col("shared_users") + more).drop("a_users", "b_users")


def similar_channels(subscriptions: DataFrame, k: int = 10, many: int = 200, first: int = 64) -> DataFrame:
    """(channel_id, rank, similar_channel_id, shared_users, similarity) for the k channels with the most similar audience.

    An audience is the set of users with a subscription row; the similarity of
    two is their shared users divided by all their users.

    Channels that share a user with at most `many` channels are found by
    pairing each such user's channels. Pairing those of a user with very many
    channels would make a pair for every two of them. Such a user's channels are
    listed by audience size instead, and read from the smallest up, `first` at
    first and four times as far each round. A channel stops reading once its k-th best
    beats every channel that only the unread parts may hold, so results are
    exact whatever `many` and `first` are.
    """
    follows = subscriptions.select("channel_id", "user_id").where("channel_id is not null and user_id is not null").distinct()
    sizes = follows.groupBy("channel_id").agg(F.count(F.lit(1)).alias("n"))
    follows = follows.join(sizes, "channel_id").checkpoint()
    busy = follows.groupBy("user_id").agg(F.count(F.lit(1)).alias("channels")).where(F.col("channels") > many).select("user_id").checkpoint()
    few = follows.join(busy, "user_id", "left_anti")
    left = few.select("user_id", F.col("channel_id").alias("a"), F.col("n").alias("a_n"))
    right = few.select("user_id", F.col("channel_id").alias("b"), F.col("n").alias("b_n"))
    met = left.join(right, "user_id").where("a < b").groupBy("a", "b", "a_n", "b_n").agg(F.count(F.lit(1)).alias("shared_users"))
    turned = met.selectExpr("b a", "a b", "b_n a_n", "a_n b_n", "shared_users")
    if busy.isEmpty():
        return _columns(_best(_scored(met.unionByName(turned)), k))

    known = follows.join(busy, "user_id")
    regulars = known.groupBy("channel_id").agg(F.collect_list("user_id").alias("users")).checkpoint()
    met = _in_both(regulars, met).checkpoint()
    turned = met.selectExpr("b a", "a b", "b_n a_n", "a_n b_n", "shared_users")
    met = met.unionByName(turned)
    best = _best(_scored(met), k).checkpoint()
    lists = assign_ids(known.select("user_id", "n", "channel_id"), ["user_id", "n", "channel_id"], "place")
    begins = lists.groupBy("user_id").agg(F.min("place").alias("begin"))
    lists = lists.join(begins, "user_id").withColumn("place", F.col("place") - F.col("begin")).drop("begin").checkpoint()
    seekers = known.select("user_id", F.col("channel_id").alias("a"), F.col("n").alias("a_n")).checkpoint()
    low, high = 0, max(first, 1)
    while not seekers.isEmpty():
        part = lists.where((F.col("place") >= low) & (F.col("place") < high)).select("user_id", F.col("channel_id").alias("b"), F.col("n").alias("b_n"))
        found = seekers.join(part, "user_id").where("a != b").select("a", "b", "a_n", "b_n", F.lit(0).cast("long").alias("shared_users"))
        found = found.distinct().join(met.select("a", "b"), ["a", "b"], "left_anti")
        seen = best.drop("rank").unionByName(_scored(_in_both(regulars, found)))
        best = _best(seen.dropDuplicates(["channel_id", "similar_channel_id"]), k).checkpoint()
        seekers = _not_settled(seekers, lists.where(F.col("place") == high), regulars, best, k).checkpoint()
        low, high = high, high * 4
    return _columns(best)


def _not_settled(seekers: DataFrame, following: DataFrame, regulars: DataFrame, best: DataFrame, k: int) -> DataFrame:
    """The seekers for which a channel in an unread part of their users' lists may still be among the k best.

    An unread channel shares at most all h listed users and is at least as large
    as the smallest channel that comes next. If it shares all of them, it comes
    after the next one in every list, which decides between equal fractions.
    """
    upcoming = following.select("user_id", F.col("n").alias("next_n"), F.col("channel_id").alias("next_id"))
    limits = (
        seekers.join(upcoming, "user_id").groupBy("a", "a_n")
        .agg(F.min("next_n").alias("least"), F.max("next_n").alias("most"), F.max("next_id").alias("next_id"), F.count(F.lit(1)).alias("open"))
        .join(regulars.select(F.col("channel_id").alias("a"), F.size("users").alias("h")), "a")
    )
    last = best.where(F.col("rank") == k).select(F.col("channel_id").alias("a"), F.col("similarity").alias("kth"), F.col("similar_channel_id").alias("kth_id"))
    size = F.greatest("least", "h")
    bound = F.col("h") / (F.col("a_n") + size - F.col("h"))
    # equal fractions need all h users, an audience of the size that comes next in every list, and a smaller id
    tie = (F.col("kth") == bound) & (
        (F.col("least") >= F.col("h")) & ((F.col("open") < F.col("h")) | (F.col("least") < F.col("most")) | (F.col("kth_id") < F.col("next_id")))
    )
    settled = F.coalesce((F.col("kth") > bound) | tie, F.lit(False))
    still = limits.join(last, "a", "left").where(~settled)
    return seekers.join(still.select("a"), "a", "left_semi")


def _columns(best: DataFrame) -> DataFrame:
    return best.select("channel_id", "rank", "similar_channel_id", "shared_users", "similarity")


def recommend_channels(subscriptions: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, rank, channel_id, proposed_by, best_rank): the k channels that each user should follow next.

    Every followed channel proposes its ten most similar ones. Channels proposed by
    most followed channels come first, then those that stand higher in a list,
    then smaller ids; what the user follows already is left out.
    """
    follows = subscriptions.select("user_id", "channel_id").where("channel_id is not null and user_id is not null").distinct()
    lists = similar_channels(subscriptions).select("channel_id", F.col("similar_channel_id").alias("proposed"), "rank")
    proposals = (
        follows.join(lists, "channel_id").groupBy("user_id", F.col("proposed").alias("channel_id"))
        .agg(F.count(F.lit(1)).alias("proposed_by"), F.min("rank").alias("best_rank"))
        .join(follows, ["user_id", "channel_id"], "left_anti")
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("proposed_by"), "best_rank", "channel_id")
    ranked = proposals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "channel_id", "proposed_by", "best_rank")
