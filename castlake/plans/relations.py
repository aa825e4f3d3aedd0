"""Reports that relate rows to others of their kind: overlapping games, retained subscriptions, late messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlake.functions.dates import DateLike, as_of_date

#: Message ids in one slice of a chat.
SLICE = 100_000


def overlapping_games(stream_games: DataFrame) -> DataFrame:
    """Pairs of game periods of one broadcast that share at least one instant, each pair once.

    A period is a distinct row and runs up to, not including, its end; without
    an end it goes on. Periods that end at or before their start are left out.
    The first of a pair starts earlier; ties go to the earlier end, then to the
    smaller game id. Only the few periods of one broadcast meet in a join.
    """
    periods = stream_games.select("stream_id", "game_id", "started_at", "ended_at").distinct()
    periods = periods.where("ended_at is null or ended_at > started_at")
    end = "coalesce({0}.ended_at, timestamp_ntz'9999-12-31 23:59:59.999999')"
    order = "struct({0}.started_at, " + end + ", {0}.game_id)"
    return (
        periods.alias("a")
        .join(periods.alias("b"), "stream_id")
        .where(F.expr(f"{order.format('a')} < {order.format('b')} and b.started_at < {end.format('a')}"))
        .select(
            "stream_id",
            F.col("a.game_id").alias("first_game_id"),
            F.col("a.started_at").alias("first_started_at"),
            F.col("a.ended_at").alias("first_ended_at"),
            F.col("b.game_id").alias("second_game_id"),
            F.col("b.started_at").alias("second_started_at"),
            F.col("b.ended_at").alias("second_ended_at"),
            F.least("a.ended_at", "b.ended_at").alias("overlap_ended_at"),
        )
    )


def late_messages(messages: DataFrame, as_of: DateLike) -> DataFrame:
    """Messages stamped earlier than one of the same chat that arrived before them, and by how much.

    Messages arrive in the order of their ids. Rows without a time, or stamped
    after the day `as_of`, have a wrong clock and play no part. A chat's
    messages are cut into slices of SLICE ids, whose latest times are carried
    forward first, so that a busy chat is spread over many tasks.
    """
    told = messages.select("chat_id", "message_id", "timestamp").where(
        F.col("timestamp") < F.date_add(as_of_date(as_of), 1).cast("timestamp_ntz")
    )
    told = told.distinct().withColumn("slice", F.floor(F.col("message_id") / SLICE))
    before = Window.partitionBy("chat_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = told.groupBy("chat_id", "slice").agg(F.max("timestamp").alias("latest"))
    carried = slices.select("chat_id", "slice", F.max("latest").over(before).alias("carried"))
    within = Window.partitionBy("chat_id", "slice").orderBy("message_id").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest("carried", F.max("timestamp").over(within))
    return (
        told.join(carried, ["chat_id", "slice"])
        .withColumn("latest_before", latest)
        .where("timestamp < latest_before")
        .select(
            "chat_id",
            "message_id",
            "timestamp",
            "latest_before",
            F.expr("cast(cast(cast(latest_before - timestamp as interval second) as decimal(18, 6)) * 1000000 as bigint)").alias("delay_us"),
        )
    )


def channel_retention(subscriptions: DataFrame, changes: DataFrame, months: int, as_of: DateLike) -> DataFrame:
    """Per channel and month of subscribing, the subscriptions and those still Active `months` later.

    The status at the check is that of the latest logged change up to it; at
    equal times the higher change id wins. Subscriptions whose check lies after
    midnight of `as_of` are left out, since their outcome is not known yet.
    """
    day = F.to_date("subscription_date")
    check = F.col("subscription_date") + F.make_interval(months=F.lit(months))
    checked = (
        subscriptions.where(F.col("subscription_date").isNotNull())
        .select("subscription_id", "channel_id", F.trunc(day, "month").alias("month"), check.alias("check"))
        .where(F.col("check") <= as_of_date(as_of).cast("timestamp_ntz"))
        .distinct()
    )
    known = changes.where(F.col("changed_at").isNotNull()).select("subscription_id", "change_id", "changed_at", "subscription_status")
    # A subscription has a handful of changes, so no key of this join is hot.
    status = F.max_by(F.struct("subscription_status"), F.struct("changed_at", "change_id"))
    kept = (
        checked.join(known, "subscription_id")
        .where("changed_at <= check")
        .groupBy("subscription_id")
        .agg(status.alias("last"))
        .where("last.subscription_status = 'Active'")
        .select("subscription_id", F.lit(1).alias("kept"))
    )
    return (
        checked.join(kept, "subscription_id", "left")
        .groupBy("channel_id", "month")
        .agg(F.count(F.lit(1)).alias("subscriber_count"), F.count("kept").alias("retained_count"))
    )
