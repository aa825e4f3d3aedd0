"""Per-entity summaries and data-quality views built from the same tables.

These go beyond the sixteen basic queries: one-row-per-channel and
one-row-per-user dashboards, genre statistics, repeated subscriptions and
shared display names, and sketch-based estimates for very large tables.
Each child table is reduced to one row per parent id before any join, so
hot parents never concentrate rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlake.plans.analytics import messages_per_chat
from castlake.schema import Tables

# log2 of the number of HLL buckets: relative standard error about 1.6%.
HLL_LG_K = 12


def _zero(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias(col)


def channel_dashboard(t: Tables) -> DataFrame:
    """One row per channel: owner, audience, broadcasts, viewers, chats and chat volume."""
    owners = t["users"].select("user_id", F.col("username").alias("owner"))
    subs = t["subscriptions"].groupBy("channel_id").agg(
        F.count_distinct("subscription_id").alias("subscription_count"),
        F.count_distinct("user_id").alias("distinct_subscribers"),
    )
    streams = t["streams"].groupBy("channel_id").agg(
        F.count("stream_id").alias("stream_count"),
        F.count(F.when(F.col("status") == "Active", 1)).alias("active_stream_count"),
        F.sum("viewers").cast("bigint").alias("total_viewers"),
    )
    chats = t["chats"].select("chat_id", "channel_id")
    chat_counts = chats.groupBy("channel_id").agg(F.count("chat_id").alias("chat_count"))
    message_counts = (
        messages_per_chat(t)
        .join(chats, "chat_id")
        .groupBy("channel_id")
        .agg(F.sum("n").alias("message_count"))
    )
    return (
        t["channels"]
        .select("channel_id", "channel_name", "user_id")
        .join(owners, "user_id", "left")
        .join(subs, "channel_id", "left")
        .join(streams, "channel_id", "left")
        .join(chat_counts, "channel_id", "left")
        .join(message_counts, "channel_id", "left")
        .select(
            "channel_id",
            "channel_name",
            "owner",
            _zero("subscription_count"),
            _zero("distinct_subscribers"),
            _zero("stream_count"),
            _zero("active_stream_count"),
            "total_viewers",
            _zero("chat_count"),
            _zero("message_count"),
        )
    )


def user_activity_summary(t: Tables) -> DataFrame:
    """One row per user: channels owned, subscriptions, channels followed, messages and their time span."""
    owned = t["channels"].groupBy("user_id").agg(F.count("channel_id").alias("channels_owned"))
    subs = t["subscriptions"].groupBy("user_id").agg(
        F.count_distinct("subscription_id").alias("subscription_count"),
        F.count_distinct("channel_id").alias("channels_followed"),
    )
    msgs = t["messages"].groupBy("user_id").agg(
        F.count_distinct("message_id").alias("messages_sent"),
        F.min("timestamp").alias("first_message_at"),
        F.max("timestamp").alias("last_message_at"),
    )
    return (
        t["users"]
        .select("user_id", "username")
        .join(owned, "user_id", "left")
        .join(subs, "user_id", "left")
        .join(msgs, "user_id", "left")
        .select(
            "user_id",
            "username",
            _zero("channels_owned"),
            _zero("subscription_count"),
            _zero("channels_followed"),
            _zero("messages_sent"),
            "first_message_at",
            "last_message_at",
        )
    )


def genre_popularity(t: Tables) -> DataFrame:
    """Per genre as stored: catalogue size, games played, links and distinct broadcasts.

    Links are counted per game before they meet the catalogue. Adaptive
    execution broadcasts the catalogue to the links where it measures it as
    small, and splits the hottest games otherwise.
    """
    games = t["games"].select("game_id", "genre")
    links = t["stream_games"].select("stream_id", "game_id").distinct()
    per_game = links.groupBy("game_id").agg(F.count("stream_id").alias("links"))
    catalogue = (
        games.join(per_game, "game_id", "left")
        .groupBy("genre")
        .agg(
            F.count("game_id").alias("games_listed"),
            F.count(F.when(F.col("links") > 0, 1)).alias("games_played"),
            F.coalesce(F.sum("links"), F.lit(0)).cast("bigint").alias("link_count"),
        )
    )
    streams = (
        links.join(games, "game_id")
        .groupBy("genre")
        .agg(F.count_distinct("stream_id").alias("distinct_streams"))
    )
    return catalogue.join(streams, catalogue["genre"].eqNullSafe(streams["genre"]), "left").select(
        catalogue["genre"],
        "games_listed",
        "games_played",
        "link_count",
        F.coalesce(F.col("distinct_streams"), F.lit(0)).cast("bigint").alias("distinct_streams"),
    )


def repeat_subscription_pairs(t: Tables) -> DataFrame:
    """User-channel pairs subscribed more than once, with their first and last dates."""
    return (
        t["subscriptions"]
        .groupBy("user_id", "channel_id")
        .agg(
            F.count_distinct("subscription_id").alias("n_subscriptions"),
            F.min("subscription_date").alias("first_date"),
            F.max("subscription_date").alias("last_date"),
        )
        .where(F.col("n_subscriptions") >= 2)
    )


def monthly_channel_growth(t: Tables) -> DataFrame:
    """Per referenced channel id and calendar month: new subscriptions and the running total.

    Subscriptions without a date are left out. The running total is a window
    per channel over the monthly counts, so a window group holds at most one
    row per month however many subscriptions the channel has.
    """
    monthly = (
        t["subscriptions"]
        .where(F.col("subscription_date").isNotNull())
        .select("channel_id", F.trunc("subscription_date", "month").alias("month"), "subscription_id")
        .groupBy("channel_id", "month")
        .agg(F.count_distinct("subscription_id").alias("new_subscriptions"))
    )
    upto = Window.partitionBy("channel_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "channel_id",
        "month",
        "new_subscriptions",
        F.sum("new_subscriptions").over(upto).cast("bigint").alias("total_subscriptions"),
    )


def channel_viewer_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Per referenced channel id: broadcasts with a viewer count, median, 90th percentile and peak viewers.

    Viewer counts are heavy-tailed, so quantiles describe a channel better
    than a mean. ``percentile_approx`` keeps a mergeable quantile summary
    per channel that is built map-side; its rank error is at most
    1/``accuracy`` of the channel's broadcasts, which makes it exact for
    channels with fewer broadcasts than ``accuracy``.
    """
    viewers = F.col("viewers")
    return (
        t["streams"]
        .where(viewers.isNotNull())
        .groupBy("channel_id")
        .agg(
            F.count(F.lit(1)).alias("streams_with_viewers"),
            F.percentile_approx(viewers, 0.5, accuracy).alias("median_viewers"),
            F.percentile_approx(viewers, 0.9, accuracy).alias("p90_viewers"),
            F.max(viewers).alias("peak_viewers"),
        )
    )


def channel_peak_hour(t: Tables) -> DataFrame:
    """Per channel: the hour of day (0-23) with most distinct messages across its chats, ties to the earlier hour.

    Messages are first counted per (chat, hour of day), which collapses a
    busy chat to at most 24 rows before the join to chats; the best hour is
    then picked per channel with ``max_by`` over those few rows.
    """
    per_chat_hour = (
        t["messages"]
        .where(F.col("timestamp").isNotNull())
        .groupBy("chat_id", F.hour("timestamp").alias("hour"))
        .agg(F.count_distinct("message_id").alias("n"))
    )
    per_channel_hour = (
        per_chat_hour.join(t["chats"].select("chat_id", "channel_id"), "chat_id")
        .groupBy("channel_id", "hour")
        .agg(F.sum("n").alias("n"))
    )
    # Highest count first, then the earliest hour: encode both in one sortable key.
    best = F.max_by(F.struct("n", "hour"), F.col("n") * F.lit(24) + (F.lit(23) - F.col("hour")))
    return per_channel_hour.groupBy("channel_id").agg(best.alias("__best")).select(
        "channel_id",
        F.col("__best.hour").alias("peak_hour"),
        F.col("__best.n").cast("bigint").alias("peak_hour_messages"),
    )


def namesake_usernames(t: Tables) -> DataFrame:
    """Display names held by two or more users; such names make lookups ambiguous."""
    return (
        t["users"]
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("n_users"))
        .where(F.col("n_users") >= 2)
    )


def channel_subscription_breakdown(t: Tables) -> DataFrame:
    """Per referenced channel id: subscriptions by status and level, plus all other values."""
    status, level = F.col("subscription_status"), F.col("subscription_level")
    cells = {
        "active_followers": (status == "Active") & (level == "Follower"),
        "active_subscribers": (status == "Active") & (level == "Subscriber"),
        "inactive_followers": (status == "Inactive") & (level == "Follower"),
        "inactive_subscribers": (status == "Inactive") & (level == "Subscriber"),
    }
    known = F.lit(False)
    for cond in cells.values():
        known = known | F.coalesce(cond, F.lit(False))
    subs = t["subscriptions"].select(
        "subscription_id", "channel_id", "subscription_status", "subscription_level"
    ).distinct()
    return subs.groupBy("channel_id").agg(
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in cells.items()],
        F.count(F.when(~known, 1)).alias("other_values"),
    )


def approx_channel_distinct_subscribers(t: Tables, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct subscribing users per channel, from mergeable HLL sketches.

    Sketches are built map-side and merged, so no (channel, user) pair is
    shuffled. Small sets are kept as exact coupon lists inside the sketch,
    so channels with few subscribers get their exact count.
    """
    return t["subscriptions"].groupBy("channel_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias(
            "approx_subscribers"
        )
    )


def approx_distinct_chatters(t: Tables, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct message authors per channel across its chats.

    One sketch per chat is built from the messages, then the per-chat
    sketches are unioned per channel: the messages are never joined to chats
    row by row.
    """
    per_chat = t["messages"].groupBy("chat_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"))
    chats = t["chats"].select("chat_id", "channel_id")
    return (
        per_chat.join(chats, "chat_id")
        .groupBy("channel_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("double").alias("approx_chatters"))
    )


def approx_top_games(t: Tables, k: int = 10, lg_k: int = HLL_LG_K) -> DataFrame:
    """The k most linked game names with estimated link counts and their rank.

    Links per game id are distinct stream ids, estimated with one HLL sketch
    per game built map-side; namesakes add up. Only one row per game id
    crosses the network.
    """
    games = t["games"].select("game_id", "game_name")
    per_game = t["stream_games"].groupBy("game_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("stream_id", lg_k)).alias("n")
    )
    top = (
        per_game.join(games, "game_id")
        .groupBy("game_name")
        .agg(F.sum("n").cast("double").alias("approx_stream_count"))
        .orderBy(F.desc("approx_stream_count"), F.asc("game_name"))
        .limit(k)
    )
    rank = Window.orderBy(F.desc("approx_stream_count"), F.asc("game_name"))
    return top.select(
        "game_name", "approx_stream_count", F.row_number().over(rank).cast("int").alias("rank")
    )
