"""Changes to existing rows: cascading user deletes and status updates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.functions.dates import DateLike, months_before
from castlake.schema import Tables
from castlake.sources.storage import ensure_checkpoint_dir


@dataclass(frozen=True)
class UserDeletion:
    report: DataFrame  # user_id, outcome, channels_deleted
    users: DataFrame  # users without the deleted rows
    channels: DataFrame  # channels without the channels of deleted users


def delete_users(t: Tables, user_ids: DataFrame) -> UserDeletion:
    """Delete users with the declared cascade: their channels go too, other references block.

    A requested user present in ``users`` is blocked when a message or a
    subscription names them, or when a stream, chat or subscription names a
    channel they own. Unblocked users are deleted together with every
    channel they own. Each reference table is reduced to its distinct keys
    (map-side) and matched against the short request list, so no large
    table is joined row by row.
    """
    requested = user_ids.select(F.col("user_id").cast("long")).where(F.col("user_id").isNotNull()).distinct()
    present = requested.join(t["users"].select("user_id"), "user_id", "left_semi")
    owned = t["channels"].select("channel_id", "user_id").join(present, "user_id", "left_semi")

    def referenced(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
        return df.select(column).distinct().join(keys, column, "left_semi")

    by_user = referenced(t["messages"], "user_id", present).unionByName(
        referenced(t["subscriptions"], "user_id", present)
    )
    channel_keys = owned.select("channel_id")
    used_channels = (
        referenced(t["streams"], "channel_id", channel_keys)
        .unionByName(referenced(t["chats"], "channel_id", channel_keys))
        .unionByName(referenced(t["subscriptions"], "channel_id", channel_keys))
    )
    by_channel = owned.join(used_channels, "channel_id", "left_semi").select("user_id")
    blocked = by_user.unionByName(by_channel).distinct().withColumn("__blocked", F.lit(True))
    owned_counts = owned.groupBy("user_id").agg(F.count(F.lit(1)).alias("__owned"))

    report = (
        requested.join(present.withColumn("__present", F.lit(True)), "user_id", "left")
        .join(blocked, "user_id", "left")
        .select(
            "user_id",
            F.when(F.col("__present").isNull(), "absent")
            .when(F.col("__blocked"), "blocked")
            .otherwise("deleted")
            .alias("outcome"),
        )
    )
    report = report.join(owned_counts, "user_id", "left").select(
        "user_id",
        "outcome",
        F.when(F.col("outcome") == "deleted", F.coalesce(F.col("__owned"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("channels_deleted"),
    )
    # stored, so that the new tables do not work it out again
    ensure_checkpoint_dir(report.sparkSession)
    report = report.checkpoint()
    deleted = report.where(F.col("outcome") == "deleted").select("user_id")
    return UserDeletion(
        report=report,
        users=t["users"].join(deleted, "user_id", "left_anti"),
        channels=t["channels"].join(deleted, "user_id", "left_anti"),
    )


def deactivate_stale_subscriptions(t: Tables, as_of: DateLike = None, months: int = 6) -> DataFrame:
    """All subscriptions once each; status 'Inactive' where dated before the cutoff.

    Rows with a null date keep their status; every other column is unchanged.
    """
    subs = t["subscriptions"].distinct()
    stale = F.col("subscription_date") < months_before(as_of, months)
    return subs.withColumn(
        "subscription_status",
        F.when(F.coalesce(stale, F.lit(False)), F.lit("Inactive")).otherwise(F.col("subscription_status")),
    ).select(*t["subscriptions"].columns)
