"""Ready-to-run reports: each function reads a dataset folder and runs one query.

Every function here takes ``(spark, root)``, where ``root`` holds the tables
as ``<root>/<name>.parquet``, reads only the tables the query needs with
their declared schemas, and returns the lazy result. Parameterised queries
use the standard report settings below unless told otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from castlake.functions import dates
from castlake.functions.dates import DateLike
from castlake.operators import integrity
from castlake.plans import accounts, analytics, audience, churn, insights, relations, similar, timelines
from castlake.sources import storage, tables
from castlake.sources.tables import read_tables, scan_table

# Standard report settings: the display name shared by the most users, the
# busiest chat, the flagship channel, and the reporting date (end of 2025).
REPORT_USERNAME = "mirokai"
REPORT_CHAT_ID = 1
REPORT_CHANNEL = "Lantern & Velvet Live"
REPORT_AS_OF = "2025-12-31"
REPORT_TOP_K = 10
# A pause after which a chat's next message starts a new conversation.
REPORT_PAUSE = dt.timedelta(minutes=30)
# The day from which churn is forecast; the log goes on after it, so forecasts can be judged.
REPORT_FORECAST_FROM = "2025-09-30"


def _t(spark: SparkSession, root: str, *names: str):
    return read_tables(spark, root, names)


# Table scans, as the table dumps read them.


def scan_users(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "users")


def scan_channels(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "channels")


def scan_chats(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "chats")


def scan_games(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "games")


def scan_streams(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "streams")


def scan_messages(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "messages")


def scan_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "subscriptions")


def scan_stream_games(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "stream_games")


# The sixteen analytics queries.


def user_registrations(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_registrations(_t(spark, root, "users"))


def channel_owners(spark: SparkSession, root: str) -> DataFrame:
    return analytics.channel_owners(_t(spark, root, "channels", "users"))


def active_streams(spark: SparkSession, root: str) -> DataFrame:
    return analytics.active_streams(_t(spark, root, "streams"))


def user_subscriptions(spark: SparkSession, root: str, username: str = REPORT_USERNAME) -> DataFrame:
    return analytics.user_subscriptions(_t(spark, root, "subscriptions", "users", "channels"), username)


def chat_history(spark: SparkSession, root: str, chat_id: int = REPORT_CHAT_ID) -> DataFrame:
    return analytics.chat_history(_t(spark, root, "messages", "users"), chat_id)


def channel_subscriber_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.channel_subscriber_counts(_t(spark, root, "subscriptions", "channels"))


def popular_games(spark: SparkSession, root: str) -> DataFrame:
    return analytics.popular_games(_t(spark, root, "games", "stream_games"))


def channel_total_viewers(spark: SparkSession, root: str, channel_name: str = REPORT_CHANNEL) -> DataFrame:
    return analytics.channel_total_viewers(_t(spark, root, "streams", "channels"), channel_name)


def channel_message_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.channel_message_counts(_t(spark, root, "messages", "chats", "channels"))


def chat_avg_message_length(spark: SparkSession, root: str) -> DataFrame:
    return analytics.chat_avg_message_length(_t(spark, root, "messages"))


def channel_subscribers(spark: SparkSession, root: str, channel_name: str = REPORT_CHANNEL) -> DataFrame:
    return analytics.channel_subscribers(_t(spark, root, "users", "subscriptions", "channels"), channel_name)


def channel_overview(spark: SparkSession, root: str) -> DataFrame:
    return analytics.channel_overview(_t(spark, root, "channels", "subscriptions", "streams"))


def multi_subscription_users(spark: SparkSession, root: str, more_than: int = 1) -> DataFrame:
    return analytics.multi_subscription_users(_t(spark, root, "users", "subscriptions"), more_than)


def stale_subscriptions(spark: SparkSession, root: str, as_of: DateLike = REPORT_AS_OF) -> DataFrame:
    old = tables.scan_before(spark, root, "subscriptions", "subscription_date", dates.months_before(as_of, 6))
    return analytics.stale_subscriptions({"subscriptions": old}, as_of)


def old_messages(spark: SparkSession, root: str, as_of: DateLike = REPORT_AS_OF) -> DataFrame:
    old = tables.scan_before(spark, root, "messages", "timestamp", dates.months_before(as_of, 6))
    return analytics.old_messages({"messages": old}, as_of)


def top_channels(spark: SparkSession, root: str, k: int = REPORT_TOP_K) -> DataFrame:
    return analytics.top_channels(_t(spark, root, "channels", "subscriptions"), k)


# Dashboards and data-quality views.


def channel_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return insights.channel_dashboard(
        _t(spark, root, "channels", "users", "subscriptions", "streams", "chats", "messages")
    )


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return insights.user_activity_summary(_t(spark, root, "users", "channels", "subscriptions", "messages"))


def genre_popularity(spark: SparkSession, root: str) -> DataFrame:
    return insights.genre_popularity(_t(spark, root, "games", "stream_games"))


def repeat_subscription_pairs(spark: SparkSession, root: str) -> DataFrame:
    return insights.repeat_subscription_pairs(_t(spark, root, "subscriptions"))


def monthly_channel_growth(spark: SparkSession, root: str) -> DataFrame:
    return insights.monthly_channel_growth(_t(spark, root, "subscriptions"))


def channel_viewer_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return insights.channel_viewer_quantiles(_t(spark, root, "streams"))


def channel_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return insights.channel_peak_hour(_t(spark, root, "messages", "chats"))


def namesake_usernames(spark: SparkSession, root: str) -> DataFrame:
    return insights.namesake_usernames(_t(spark, root, "users"))


def channel_subscription_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return insights.channel_subscription_breakdown(_t(spark, root, "subscriptions"))


def approx_channel_distinct_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return insights.approx_channel_distinct_subscribers(_t(spark, root, "subscriptions"))


def approx_distinct_chatters(spark: SparkSession, root: str) -> DataFrame:
    return insights.approx_distinct_chatters(_t(spark, root, "messages", "chats"))


def approx_top_games(spark: SparkSession, root: str, k: int = REPORT_TOP_K) -> DataFrame:
    return insights.approx_top_games(_t(spark, root, "games", "stream_games"), k)


def stream_game_overlap(spark: SparkSession, root: str) -> DataFrame:
    return relations.overlapping_games(scan_table(spark, root, "stream_games"))


def late_message_report(spark: SparkSession, root: str, as_of: DateLike = REPORT_AS_OF) -> DataFrame:
    return relations.late_messages(scan_table(spark, root, "messages"), as_of)


def channel_retention(spark: SparkSession, root: str, months: int = 3, as_of: DateLike = REPORT_AS_OF) -> DataFrame:
    changes = scan_table(spark, root, "subscription_changes")
    return relations.channel_retention(scan_table(spark, root, "subscriptions"), changes, months, as_of)


def duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    storage.ensure_checkpoint_dir(spark)
    return accounts.duplicate_accounts(scan_table(spark, root, "users"))


def similar_channels(spark: SparkSession, root: str, k: int = REPORT_TOP_K) -> DataFrame:
    storage.ensure_checkpoint_dir(spark)
    return similar.similar_channels(scan_table(spark, root, "subscriptions"), k)


def recommend_channels(spark: SparkSession, root: str, k: int = REPORT_TOP_K) -> DataFrame:
    storage.ensure_checkpoint_dir(spark)
    return similar.recommend_channels(scan_table(spark, root, "subscriptions"), k)


def broadcast_chat_report(spark: SparkSession, root: str) -> DataFrame:
    storage.ensure_checkpoint_dir(spark)
    return audience.broadcast_chat_report(_t(spark, root, "streams", "chats", "messages"))


def peak_live_broadcasts(spark: SparkSession, root: str, as_of: DateLike = REPORT_AS_OF) -> DataFrame:
    return timelines.peak_live_broadcasts(scan_table(spark, root, "streams"), as_of)


def chat_sessions(spark: SparkSession, root: str, pause: dt.timedelta = REPORT_PAUSE) -> DataFrame:
    return timelines.chat_sessions(scan_table(spark, root, "messages"), pause)


def active_periods(spark: SparkSession, root: str) -> DataFrame:
    return timelines.active_periods(scan_table(spark, root, "subscription_changes"))


def subscription_churn_risk(spark: SparkSession, root: str, as_of: DateLike = REPORT_FORECAST_FROM, days: int = 30) -> DataFrame:
    storage.ensure_checkpoint_dir(spark)
    return churn.churn_risk(scan_table(spark, root, "subscription_changes"), as_of, days)


def message_subscriber_status(spark: SparkSession, root: str) -> DataFrame:
    return timelines.message_subscriber_status(_t(spark, root, "messages", "chats", "subscriptions", "subscription_changes"))


def daily_active_users(spark: SparkSession, root: str, as_of: DateLike = REPORT_AS_OF) -> DataFrame:
    return timelines.daily_active_users(_t(spark, root, "messages", "subscriptions"), as_of)


# Integrity checks over the eight tables.


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_not_null(read_tables(spark, root))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_primary_keys(read_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_unique(_t(spark, root, "users", "channels"))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_keys(read_tables(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_domains(_t(spark, root, "streams", "subscriptions"))


def check_lengths(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_lengths(_t(spark, root, "users", "channels", "games", "streams", "subscriptions"))


def validate_tables(spark: SparkSession, root: str) -> DataFrame:
    return integrity.validate(read_tables(spark, root))
