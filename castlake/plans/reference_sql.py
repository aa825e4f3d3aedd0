"""DuckDB SQL that states what each report returns, for checking the Spark plans.

Each query with a plain SQL statement of its result has a file
``sql/<query>.sql`` beside this module; the SQL runs over views named after
the eight tables and uses the standard report settings of
:mod:`castlake.plans.reports`. ``validate_tables`` is the union of the six
check statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

CHECKS = (
    "check_not_null",
    "check_primary_keys",
    "check_unique",
    "check_foreign_keys",
    "check_domains",
    "check_lengths",
)


# Queries whose result is stated by another query's SQL: incremental versions
# end with the batch result, and a load reports exactly the validation findings.
SAME_RESULT_AS = {
    "stream_channel_message_counts": "channel_message_counts",
    "stream_chat_avg_message_length": "chat_avg_message_length",
    "stream_channel_subscriber_counts": "channel_subscriber_counts",
    "stream_hourly_chat_volume": "hourly_chat_volume",
    "stream_dedupe_messages": "distinct_messages",
    "load_tables": "validate_tables",
}

ANALYTICS_SUITE = (
    "user_registrations", "channel_owners", "active_streams", "user_subscriptions", "chat_history",
    "channel_subscriber_counts", "popular_games", "channel_total_viewers", "channel_message_counts",
    "chat_avg_message_length", "channel_subscribers", "channel_overview", "multi_subscription_users",
    "stale_subscriptions", "old_messages", "top_channels",
)


def available() -> list[str]:
    files = [p.stem for p in SQL_DIR.glob("*.sql")]
    return sorted(files + ["validate_tables", "analytics_report_suite", *SAME_RESULT_AS])


def reference_sql(name: str) -> str:
    if name in SAME_RESULT_AS:
        return reference_sql(SAME_RESULT_AS[name])
    if name == "validate_tables":
        return "\nUNION ALL\n".join(f"SELECT * FROM ({reference_sql(c)})" for c in CHECKS)
    if name == "analytics_report_suite":
        return "\nUNION ALL\n".join(
            f"SELECT '{q}' AS query_name, COUNT(*)::BIGINT AS n_rows FROM ({reference_sql(q)})"
            for q in ANALYTICS_SUITE
        )
    return (SQL_DIR / f"{name}.sql").read_text()
