"""Bringing subscriptions up to date with the log of their status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.schema import spec
from castlake.sources import storage
from castlake.sources.tables import scan_table, write_table

REJECTED = "rejected_changes.parquet"


def with_reason(changes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add `reason`: why a change can't be applied, or null if it can.

    Reasons are "no time", "status not allowed" and "unknown subscription"; the
    first that holds is given. A null status is allowed.
    """
    allowed = spec("subscriptions").domains["subscription_status"]
    known = subscriptions.select(F.col("subscription_id").alias("known")).distinct()
    return changes.join(known, F.col("subscription_id") == F.col("known"), "left").select(
        *changes.columns,
        F.when(F.col("changed_at").isNull(), "no time")
        .when(~F.col("subscription_status").isin(*allowed), "status not allowed")
        .when(F.col("known").isNull(), "unknown subscription")
        .alias("reason"),
    )


def with_latest_status(subscriptions: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per subscription id, with the status of its latest accepted change.

    The latest is the one with the highest changed_at, then the highest change_id.
    Its status counts even if it is null. Subscriptions without a change keep theirs.
    """
    latest = accepted.groupBy("subscription_id").agg(
        F.max(F.struct("changed_at", "change_id", F.col("subscription_status").alias("status"))).alias("latest")
    )
    status = F.when(F.col("latest").isNull(), F.col("subscription_status")).otherwise(F.col("latest.status"))
    return (
        subscriptions.dropDuplicates(["subscription_id"])
        .join(latest, "subscription_id", "left")
        .withColumn("subscription_status", status)
        .select(*subscriptions.columns)
    )


def apply_subscription_changes(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Write the updated subscriptions and the rejected changes to `out`; returns the subscriptions.

    Changes that can't be applied go to `<out>/rejected_changes.parquet` as they
    were logged, repeated rows included, with a `reason`. Both tables appear
    together. Applying the same log again changes nothing, and neither the order
    of its rows nor repeated rows matter.
    """
    subscriptions, changes = (scan_table(spark, source, name) for name in ("subscriptions", "subscription_changes"))
    staging = storage.fresh_dir(f"{out.rstrip('/')}.staging", "run")
    judged = with_reason(changes, subscriptions)
    judged.where("reason is not null").write.parquet(f"{staging}/{REJECTED}")
    write_table(with_latest_status(subscriptions, judged.where("reason is null")), staging, "subscriptions")
    storage.publish(spark, staging, out)
    return scan_table(spark, out, "subscriptions")
