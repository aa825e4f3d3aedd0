"""User accounts that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.operators.components import components
from castlake.operators.running import salted_join
from castlake.sources import storage
from castlake.sources.tables import read_tables, write_tables_atomically

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """(user_id, account_id, group_size) for users who share an email or a login, directly or through others.

    Emails are compared without the case of A to Z, logins exactly. Null, empty
    and white-space values link nobody. `account_id` is the smallest user_id of
    the group; users linked to nobody have no row. Users who share a value are
    linked to the smallest of them, not to each other, so a value that very many
    share makes one link per user.
    """
    values = F.array(
        F.struct(F.lit("email").alias("kind"), F.translate("email", _UPPER, _LOWER).alias("value")),
        F.struct(F.lit("login").alias("kind"), F.col("login").alias("value")),
    )
    # \P{...}: at least one character that is not white space
    held = users.select("user_id", F.inline(values)).where(F.col("value").rlike(r"\P{IsWhite_Space}"))
    shared = held.groupBy("kind", "value").agg(F.min("user_id").alias("a"), F.max("user_id").alias("most")).where("a < most")
    links = held.join(shared, ["kind", "value"]).where("a < user_id").select("a", F.col("user_id").alias("b"))
    groups = components(links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("account_id"), "group_size"
    )


#: Tables whose rows belong to a user, with the column that tells their rows apart.
OWNED = {"channels": "channel_id", "messages": "message_id", "subscriptions": "subscription_id"}


def merged_accounts(users: DataFrame, channels: DataFrame) -> DataFrame:
    """(user_id, account_id) for every account that a group of duplicates can do without.

    A user may own only one channel, so groups that own several stay as they are.
    """
    groups = duplicate_accounts(users).select("user_id", "account_id")
    owned = channels.join(groups, "user_id").groupBy("account_id").agg(F.count(F.lit(1)).alias("owned"))
    several = owned.where("owned > 1").select("account_id")
    return groups.where("user_id <> account_id").join(several, "account_id", "left_anti").select("user_id", "account_id")


def merge_duplicate_accounts(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Merge duplicate accounts into the one with the smallest id; writes users, channels, messages and subscriptions to `out`.

    The remaining users row is unchanged, and it takes over what the removed ones
    had. All other values and repeated rows stay as stored. The four tables
    appear together or not at all. Returns one row per removed user with the
    number of distinct channels, messages and subscriptions that it had.
    """
    storage.ensure_checkpoint_dir(spark)
    tables = read_tables(spark, source, ["users", *OWNED])
    merged = merged_accounts(tables["users"], tables["channels"]).checkpoint()
    new = {"users": tables["users"].join(merged, "user_id", "left_anti")}
    report = merged
    for name, key in OWNED.items():
        owner = F.coalesce("account_id", "user_id")
        new[name] = salted_join(tables[name], merged, "user_id", key).withColumn("user_id", owner)
        had = tables[name].join(merged, "user_id", "left_semi").groupBy("user_id")
        report = report.join(had.agg(F.count_distinct(key).alias(f"{name[:-1]}_count")), "user_id", "left")
    report = report.na.fill(0).checkpoint()
    write_tables_atomically(spark, new, out)
    return report
