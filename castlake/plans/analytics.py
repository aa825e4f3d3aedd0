"""The sixteen platform analytics queries, as functions of a table mapping.

Each function takes ``t`` (table name -> DataFrame with the declared schema)
and returns a lazy DataFrame; nothing is collected.

Scale notes that apply throughout:

* messages and subscriptions may carry exact repeated rows. Counts are over
  distinct ids. Because rows sharing an id are identical, an id belongs to
  exactly one chat/channel/user, so a per-parent distinct count can be
  summed over parents without double counting, and ``distinct()`` on the
  needed columns keeps one copy per id through a hash aggregate (no sort).
* Hot parents (one chat or channel can hold a large share of all rows) are
  never joined row by row: children are first reduced to one row per parent
  with a distinct count, which Spark plans as an aggregate over
  ``(parent, id)`` followed by partial counts. Both shuffles spread evenly,
  and the join that follows sees one row per parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.functions.dates import DateLike, months_before
from castlake.schema import Tables


def subscriptions_per_channel(t: Tables) -> DataFrame:
    """channel_id, n: distinct subscription ids per referenced channel id."""
    return t["subscriptions"].groupBy("channel_id").agg(
        F.count_distinct("subscription_id").alias("n")
    )


def messages_per_chat(t: Tables) -> DataFrame:
    """chat_id, n: distinct message ids per referenced chat id."""
    return t["messages"].groupBy("chat_id").agg(F.count_distinct("message_id").alias("n"))


def links_per_game(t: Tables) -> DataFrame:
    """game_id, n: distinct (stream_id, game_id) links per referenced game id."""
    return t["stream_games"].groupBy("game_id").agg(F.count_distinct("stream_id").alias("n"))


def user_registrations(t: Tables) -> DataFrame:
    """Every user's display name and registration time, namesakes included."""
    return t["users"].select("username", "registration_date")


def channel_owners(t: Tables) -> DataFrame:
    """Each channel with its owner's display name; channels with a missing owner drop out."""
    owners = t["users"].select("user_id", F.col("username").alias("owner"))
    return t["channels"].select("channel_name", "user_id").join(owners, "user_id").select(
        "channel_name", "owner"
    )


def active_streams(t: Tables) -> DataFrame:
    """Broadcasts whose status is exactly 'Active', whatever their end time."""
    return t["streams"].where(F.col("status") == "Active").select("stream_title", "viewers")


def user_subscriptions(t: Tables, username: str) -> DataFrame:
    """Subscriptions of every user with the given display name, with channel names."""
    named = t["users"].where(F.col("username") == username).select("user_id", "username")
    subs = (
        t["subscriptions"]
        .select("subscription_id", "user_id", "channel_id", "subscription_date")
        .join(named, "user_id")
        .distinct()
    )
    channels = t["channels"].select("channel_id", "channel_name")
    return subs.join(channels, "channel_id").select("username", "channel_name", "subscription_date")


def chat_history(t: Tables, chat_id: int) -> DataFrame:
    """One chat's messages with their authors, oldest first (null times last, then by id)."""
    msgs = (
        t["messages"]
        .where(F.col("chat_id") == chat_id)
        .select("message_id", "user_id", "message_text", "timestamp")
        .distinct()
    )
    authors = t["users"].select("user_id", "username")
    return (
        msgs.join(authors, "user_id")
        .orderBy(F.col("timestamp").asc_nulls_last(), F.col("message_id").asc())
        .select("message_text", "timestamp", "username")
    )


def channel_subscriber_counts(t: Tables) -> DataFrame:
    """Subscription rows per channel name; channels without any are left out."""
    channels = t["channels"].select("channel_id", "channel_name")
    return (
        subscriptions_per_channel(t)
        .join(channels, "channel_id")
        .groupBy("channel_name")
        .agg(F.sum("n").cast("bigint").alias("subscriber_count"))
    )


def popular_games(t: Tables) -> DataFrame:
    """Broadcast-game links per game name, most played first; namesakes merge."""
    games = t["games"].select("game_id", "game_name")
    return (
        links_per_game(t)
        .join(games, "game_id")
        .groupBy("game_name")
        .agg(F.sum("n").cast("bigint").alias("stream_count"))
        .orderBy(F.desc("stream_count"), F.asc("game_name"))
    )


def channel_total_viewers(t: Tables, channel_name: str) -> DataFrame:
    """Viewers summed over every broadcast of the channel(s) with that name; no broadcast, no row."""
    named = t["channels"].where(F.col("channel_name") == channel_name).select(
        "channel_id", "channel_name"
    )
    return (
        t["streams"]
        .select("channel_id", "viewers")
        .join(named, "channel_id")
        .groupBy("channel_name")
        .agg(F.sum("viewers").cast("bigint").alias("total_viewers"))
    )


def channel_message_counts(t: Tables) -> DataFrame:
    """Messages per channel name across all of its chats; silent channels are left out."""
    chats = t["chats"].select("chat_id", "channel_id")
    channels = t["channels"].select("channel_id", "channel_name")
    return (
        messages_per_chat(t)
        .join(chats, "chat_id")
        .join(channels, "channel_id")
        .groupBy("channel_name")
        .agg(F.sum("n").cast("bigint").alias("message_count"))
    )


def chat_avg_message_length(t: Tables) -> DataFrame:
    """Mean text length in characters per chat, over distinct messages; null texts skipped."""
    return (
        t["messages"]
        .select("message_id", "chat_id", F.length("message_text").alias("n_chars"))
        .distinct()
        .groupBy("chat_id")
        .agg(F.avg("n_chars").alias("avg_message_length"))
    )


def channel_subscribers(t: Tables, channel_name: str) -> DataFrame:
    """Users subscribed to the channel with that name, one row per user.

    The channel is looked up with a scalar subquery: no match gives no rows,
    and a name held by two or more channels fails the query, since the
    lookup is ambiguous.
    """
    channel = t["channels"].where(F.col("channel_name") == channel_name).select("channel_id")
    subscribers = t["subscriptions"].where(F.col("channel_id") == channel.scalar()).select("user_id")
    return t["users"].join(subscribers, "user_id", "left_semi").select("username")


def channel_overview(t: Tables) -> DataFrame:
    """Subscriptions and broadcasts per channel name, zeros included, biggest audience first.

    Both children are counted per channel id before joining, so a channel's
    subscriptions never multiply its broadcasts.
    """
    streams = t["streams"].groupBy("channel_id").agg(F.count_distinct("stream_id").alias("s"))
    return (
        t["channels"]
        .select("channel_id", "channel_name")
        .join(subscriptions_per_channel(t), "channel_id", "left")
        .join(streams, "channel_id", "left")
        .groupBy("channel_name")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("subscriber_count"),
            F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("stream_count"),
        )
        .orderBy(F.desc("subscriber_count"), F.asc("channel_name"))
    )


def multi_subscription_users(t: Tables, more_than: int = 1) -> DataFrame:
    """Users with more than ``more_than`` subscriptions, repeats to one channel included."""
    counts = (
        t["subscriptions"]
        .groupBy("user_id")
        .agg(F.count_distinct("subscription_id").alias("subscription_count"))
        .where(F.col("subscription_count") > more_than)
    )
    return t["users"].select("user_id", "username").join(counts, "user_id").select(
        "user_id", "username", "subscription_count"
    )


def stale_subscriptions(t: Tables, as_of: DateLike = None, months: int = 6) -> DataFrame:
    """Subscriptions dated strictly before midnight ``months`` calendar months before ``as_of``."""
    return (
        t["subscriptions"]
        .where(F.col("subscription_date") < months_before(as_of, months))
        .distinct()
    )


def old_messages(t: Tables, as_of: DateLike = None, months: int = 6) -> DataFrame:
    """Messages sent strictly before midnight ``months`` calendar months before ``as_of``."""
    return (
        t["messages"]
        .where(F.col("timestamp") < months_before(as_of, months))
        .distinct()
    )


def top_channels(t: Tables, k: int = 10) -> DataFrame:
    """The k channels with most subscriptions, per channel id; ties go to the smaller id.

    Sort-then-limit plans as a top-k (TakeOrderedAndProject): each partition
    keeps only its best k rows.
    """
    return (
        t["channels"]
        .select("channel_id", "channel_name")
        .join(subscriptions_per_channel(t), "channel_id", "left")
        .select(
            "channel_id",
            "channel_name",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("subscriber_count"),
        )
        .orderBy(F.desc("subscriber_count"), F.asc("channel_id"))
        .limit(k)
        .select("channel_name", "subscriber_count")
    )
