"""Reports that follow the platform over time: live broadcasts, conversations, subscription periods, daily activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlake.functions.dates import DateLike, as_of_date
from castlake.operators.running import running, salted_join
from castlake.schema import Tables


def _day(column: str) -> Column:
    return F.col(column).cast("date")


def _days_to(first: DataFrame, as_of: DateLike) -> DataFrame:
    """(day) for every day from the one in `first` (day) to `as_of`; none if it is later or null."""
    last = as_of_date(as_of)
    return first.where(F.col("day") <= last).select(F.explode(F.sequence("day", last)).alias("day"))


def _end_of(as_of: DateLike) -> Column:
    return F.date_add(as_of_date(as_of), 1).cast("timestamp_ntz")


def peak_live_broadcasts(streams: DataFrame, as_of: DateLike) -> DataFrame:
    """(day, peak_count, peak_at): the most broadcasts live at once on each day, and when that was first so.

    A broadcast is live from its start up to, not including, its end; without an
    end it goes on. Days run from the first broadcast's to `as_of`, none left out.
    Starts and ends are summed per instant, days are carried forward one row each.
    """
    live = streams.where("end_datetime is null or end_datetime > start_datetime")
    changes = live.select(F.col("start_datetime").alias("at"), F.lit(1).alias("change")).unionByName(
        live.select(F.col("end_datetime").alias("at"), F.lit(-1).alias("change"))
    )
    changes = changes.where(F.col("at") < _end_of(as_of)).groupBy("at").agg(F.sum("change").alias("change"))
    midnights = _days_to(changes.agg(F.min("at").cast("date").alias("day")), as_of)
    at = changes.unionByName(midnights.select(F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).cast("long").alias("change")))
    counted = running(
        at.withColumn("all", F.lit(0)), ["all"], _day("at"), ["at"], sums={"live": F.col("change")}, upto="peers"
    )
    best = F.min(F.struct((-F.col("live")).alias("less"), "at")).alias("best")
    return counted.groupBy(_day("at").alias("day")).agg(best).select(
        "day", (-F.col("best.less")).alias("peak_count"), F.col("best.at").alias("peak_at")
    )


def chat_sessions(messages: DataFrame, pause: dt.timedelta) -> DataFrame:
    """Conversations of every chat: messages less than `pause` apart, with their times and numbers of messages and authors.

    Messages without a time are left out and repeated rows count once. A chat is
    followed day by day, so a busy one is spread over many tasks. A session is
    known by its start: within a day that is the latest message after a pause,
    and each day is told when the session began that its first message is in.
    """
    sent = messages.where("chat_id is not null and timestamp is not null").withColumn("day", _day("timestamp"))
    in_day = Window.partitionBy("chat_id", "day").orderBy("timestamp")
    opens = F.col("timestamp") - F.lag("timestamp").over(in_day) >= F.lit(pause)
    opened = F.when(opens, F.col("timestamp")).alias("opened")
    sent = sent.select("chat_id", "day", "timestamp", "message_id", "user_id", opened, F.lead("timestamp").over(in_day).alias("next"))
    # a total up to the row takes in all messages at its instant
    sent = sent.withColumn("opened", F.max("opened").over(in_day))

    # the last row of a day knows all of it, so nothing is grouped
    days = sent.withColumn("first", F.min("timestamp").over(in_day)).where("next is null")
    days = days.select("chat_id", "day", "first", F.col("timestamp").alias("last"), "opened")
    by_day = Window.partitionBy("chat_id").orderBy("day")
    goes_on = F.col("first") - F.lag("last").over(by_day) < F.lit(pause)
    days = days.withColumn("new", F.when(goes_on, None).otherwise(F.col("first")))
    earlier = F.max(F.greatest("new", "opened")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("chat_id", "day", F.greatest("new", earlier).alias("began"))

    # one row per message and author of a session, so that both are counted without a session's rows in one task
    ids = F.inline(F.array(
        F.struct(F.col("message_id").alias("id"), F.lit(True).alias("is_message")),
        F.struct(F.col("user_id").alias("id"), F.lit(False).alias("is_message")),
    ))
    placed = sent.join(days, ["chat_id", "day"]).select("chat_id", F.coalesce("opened", "began").alias("started_at"), "timestamp", ids)
    once = placed.groupBy("chat_id", "started_at", "is_message", "id").agg(F.max("timestamp").alias("ended_at"))
    return once.groupBy("chat_id", "started_at").agg(
        F.max("ended_at").alias("ended_at"),
        F.count(F.when(F.col("is_message"), F.col("id"))).alias("message_count"),
        F.count(F.when(~F.col("is_message"), F.col("id"))).alias("chatter_count"),
    )


def active_periods(changes: DataFrame) -> DataFrame:
    """(subscription_id, active_from, active_until): unbroken periods in which a subscription was Active.

    Of changes at one time the one with the highest id has effect; those without
    a time have none. A period that has not ended has a null end.
    """
    known = changes.where("changed_at is not null")
    # a struct, so that a null status of the latest change is kept
    told = known.groupBy("subscription_id", "changed_at").agg(
        F.max_by(F.struct(F.coalesce(F.col("subscription_status") == "Active", F.lit(False)).alias("active")), "change_id").alias("s")
    ).select("subscription_id", "changed_at", "s.active")
    # a subscription has a handful of changes, so no window is large
    order = Window.partitionBy("subscription_id").orderBy("changed_at")
    turns = told.withColumn("before", F.lag("active").over(order)).where("active != coalesce(before, false)")
    return turns.withColumn("active_until", F.lead("changed_at").over(order)).where("active").select(
        "subscription_id", F.col("changed_at").alias("active_from"), "active_until"
    )


def message_subscriber_status(t: Tables) -> DataFrame:
    """Each message with its channel and its author's subscription status there at the time.

    'Active' if one of the author's subscriptions to the channel was, 'Inactive'
    if they only had others by then, and null if none was logged yet, or if the
    message's time or channel is not known. The changes of an author's
    subscriptions and their messages are put in one order per author and
    channel, and followed day by day, so even a very busy author is spread out.
    """
    messages = t["messages"].select("message_id", "user_id", "chat_id", "timestamp").distinct()
    placed = salted_join(messages, t["chats"].select("chat_id", "channel_id"), "chat_id", "message_id")
    placed = placed.select("message_id", "user_id", "channel_id", "timestamp")
    changes = t["subscription_changes"].where("changed_at is not null")
    periods = active_periods(changes)
    steps = (
        changes.groupBy("subscription_id").agg(F.min("changed_at").alias("at")).selectExpr("subscription_id", "at", "1 known", "0 active")
        .unionByName(periods.selectExpr("subscription_id", "active_from at", "0 known", "1 active"))
        .unionByName(periods.where("active_until is not null").selectExpr("subscription_id", "active_until at", "0 known", "-1 active"))
    )
    held = t["subscriptions"].select("subscription_id", "user_id", "channel_id").distinct()
    steps = steps.join(held, "subscription_id").select("user_id", "channel_id", F.col("at").alias("timestamp"), "known", "active")
    told = placed.where("timestamp is not null and channel_id is not null")
    both = told.unionByName(steps, allowMissingColumns=True)
    so_far = running(
        both, ["user_id", "channel_id"], _day("timestamp"), ["timestamp"],
        sums={"n_known": F.col("known"), "n_active": F.col("active")}, upto="peers",
    ).where("message_id is not null")
    status = F.when(F.col("n_active") > 0, "Active").when(F.col("n_known") > 0, "Inactive")
    untold = placed.where("timestamp is null or channel_id is null")
    columns = ["message_id", "user_id", "channel_id"]
    return so_far.select(*columns, status.alias("subscription_status")).unionByName(
        untold.select(*columns, F.lit(None).cast("string").alias("subscription_status"))
    )


def daily_active_users(t: Tables, as_of: DateLike) -> DataFrame:
    """(day, active_users, active_users_7d, active_users_30d): distinct users who wrote or subscribed by day, week and 30 days.

    Days run from the first with an active user to `as_of`. A user's active day
    counts for the days after it until the window or the user's next active day
    ends it, so each user adds one rise and one fall per active day and window
    instead of a row per day that it is counted on.
    """
    acts = t["messages"].select("user_id", _day("timestamp").alias("day")).unionByName(
        t["subscriptions"].select("user_id", _day("subscription_date").alias("day"))
    )
    acts = acts.where(F.col("day") <= as_of_date(as_of)).distinct()
    spans = acts.withColumn("next", F.lead("day").over(Window.partitionBy("user_id").orderBy("day")))
    windows = {"active_users": 1, "active_users_7d": 7, "active_users_30d": 30}
    ends = [F.least("next", F.date_add("day", n)) for n in windows.values()]
    steps = spans.select(F.inline(F.array(
        F.struct("day", *[F.lit(1).alias(w) for w in windows]),
        *[F.struct(e.alias("day"), *[F.lit(-int(v == w)).alias(v) for v in windows]) for w, e in zip(windows, ends)],
    )))
    changes = steps.groupBy("day").agg(*[F.sum(w).alias(w) for w in windows])
    days = _days_to(acts.agg(F.min("day").alias("day")), as_of)
    # one row per calendar day is left here
    so_far = Window.orderBy("day")
    joined = days.join(changes, "day", "left")
    return joined.select("day", *[F.coalesce(F.sum(w).over(so_far), F.lit(0)).alias(w) for w in windows])
