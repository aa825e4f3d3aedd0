"""Jobs that write tables: loads, copies, resets, report suites, appends, merges, updates, deletes.

Each job takes its source and target folders as arguments. Jobs that
publish several tables stage them first and move the staging folder into
place with one rename (:func:`castlake.sources.tables.write_tables_atomically`),
so readers see all of the tables or none and a job that dies part-way
leaves nothing published. Results that are returned after a write are read
back from the written files.

The ``run_*`` functions at the end run each job on a dataset folder with
the standard settings, writing into fresh folders under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.functions.dates import DateLike
from castlake.operators import integrity
from castlake.operators.defaults import apply_defaults
from castlake.operators.ids import assign_ids
from castlake.operators.lifecycle import deactivate_stale_subscriptions, delete_users
from castlake.operators.merge import insert_if_absent, nulls_last
from castlake.operators.sampling import sample_exact
from castlake.plans import accounts, archive, changes, loading, phrases, reports
from castlake.schema import MESSAGES, SPECS, TABLE_ORDER, Tables, spec
from castlake.sources import storage
from castlake.sources.tables import (
    append_rows,
    read_tables,
    scan_table,
    table_path,
    write_table,
    write_tables_atomically,
)


def row_counts(spark: SparkSession, root: str, names, label: str = "table_name") -> DataFrame:
    """One row per table: its name and the row count read back from ``root``."""
    parts = [
        spark.read.parquet(table_path(root, n)).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(n).alias(label), F.col("n_rows").cast("long")
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def _scan_given(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table without the columns that have a default and are missing from its files."""
    stored = spark.read.parquet(table_path(root, name)).columns
    return scan_table(spark, root, name).drop(*[c for c in spec(name).defaults if c not in stored])


def load_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the eight raw tables into ``target`` all-or-nothing; returns the integrity findings.

    The tables are read with their declared schema, defaults are applied and
    every rule is evaluated before anything is written. Only when there is
    no finding are all eight tables published together; otherwise nothing
    is written and an existing target is left as it was.
    """
    t = {n: apply_defaults(_scan_given(spark, source, n), n) for n in TABLE_ORDER}
    storage.ensure_checkpoint_dir(spark)
    findings = integrity.validate(t).checkpoint()
    if findings.isEmpty():
        write_tables_atomically(spark, t, target)
    return findings


def dump_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy all eight tables as they are into ``target``; returns row counts read back from the copy."""
    write_tables_atomically(spark, read_tables(spark, source), target)
    return row_counts(spark, target, TABLE_ORDER)


def recreate_empty_tables(spark: SparkSession, target: str) -> DataFrame:
    """Replace the eight tables in ``target`` with empty tables of the declared schemas.

    Returns one row per column as read back from the new tables:
    table_name, column_name, data_type and 1-based position. Empty tables
    restart id numbering: the next id handed out by :func:`append_messages`
    or :func:`castlake.operators.ids.assign_ids` starting after the maximum
    is 1.
    """
    rows = []
    for name in TABLE_ORDER:
        s = SPECS[name]
        write_table(spark.createDataFrame([], s.schema), target, name, mode="overwrite")
        schema = spark.read.schema(s.schema).parquet(table_path(target, name)).schema
        rows += [(name, f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, position int")


ANALYTICS_SUITE = (
    "user_registrations",
    "channel_owners",
    "active_streams",
    "user_subscriptions",
    "chat_history",
    "channel_subscriber_counts",
    "popular_games",
    "channel_total_viewers",
    "channel_message_counts",
    "chat_avg_message_length",
    "channel_subscribers",
    "channel_overview",
    "multi_subscription_users",
    "stale_subscriptions",
    "old_messages",
    "top_channels",
)


def analytics_report_suite(
    spark: SparkSession,
    source: str,
    target: str,
    username: str = reports.REPORT_USERNAME,
    chat_id: int = reports.REPORT_CHAT_ID,
    channel_name: str = reports.REPORT_CHANNEL,
    as_of: DateLike = reports.REPORT_AS_OF,
    k: int = reports.REPORT_TOP_K,
) -> DataFrame:
    """Run the sixteen analytics queries with one parameter set and publish all results or none.

    Each result is written to ``<target>/<query>.parquet``; a failing query
    (for example an ambiguous channel name) fails the suite before anything
    is published. Returns query_name and the row count read back.
    """
    params: Mapping[str, dict] = {
        "user_subscriptions": {"username": username},
        "chat_history": {"chat_id": chat_id},
        "channel_total_viewers": {"channel_name": channel_name},
        "channel_subscribers": {"channel_name": channel_name},
        "stale_subscriptions": {"as_of": as_of},
        "old_messages": {"as_of": as_of},
        "top_channels": {"k": k},
    }
    staging = storage.fresh_dir(target.rstrip("/") + ".staging", "run")
    for name in ANALYTICS_SUITE:
        query: Callable[..., DataFrame] = getattr(reports, name)
        query(spark, source, **params.get(name, {})).write.parquet(table_path(staging, name))
    storage.publish(spark, staging, target)
    return row_counts(spark, target, ANALYTICS_SUITE, label="query_name")


def number_messages(messages: DataFrame, start=1) -> DataFrame:
    """Every message row, repeats included, numbered start, start + 1, ... by time (nulls last), then id."""
    numbered = assign_ids(
        messages, [F.col("timestamp").asc_nulls_last(), F.col("message_id").asc()], "new_id", start=start
    )
    return numbered.select("new_id", *MESSAGES.column_names)


def append_with_new_ids(
    spark: SparkSession,
    root: str,
    name: str,
    batch: DataFrame,
    order: list,
    parents: Tables,
) -> DataFrame:
    """Append ``batch`` to ``<root>/<name>.parquet`` with new consecutive ids; returns the numbered batch.

    The batch gets the table's declared defaults for omitted columns, then
    new ids continue after the table's current maximum (1 for an empty
    table) in ``order``. Before anything is written the batch is checked
    against the table's rules: row rules, ids unique across table and batch,
    and references to the tables in ``parents`` (references to tables not
    given are not checked). If any rule is broken nothing is written; the
    numbered batch is returned either way. Writing adds new files and never
    rewrites existing ones.
    """
    s = SPECS[name]
    (key,) = s.key
    current = scan_table(spark, root, name)
    start = F.coalesce(current.agg(F.max(key)).scalar(), F.lit(0)) + F.lit(1)
    incoming = batch.drop(key)
    for column, value in s.defaults.items():
        if column not in incoming.columns:
            incoming = incoming.withColumn(column, F.lit(value))
    numbered = assign_ids(incoming, order, key, start=start).select(
        [F.col(c).cast(t).alias(c) for c, t in s.columns]
    )
    combined = current.join(numbered.select(key), key, "left_semi").unionByName(numbered)
    checks = [integrity.check_row_rules(numbered, s), integrity.check_primary_key(combined, s)]
    for column, (parent, parent_column) in s.references.items():
        if parent in parents:
            checks.append(integrity.check_reference(numbered, s, column, parents[parent], parent_column))
    if reduce(DataFrame.unionByName, checks).isEmpty():
        append_rows(numbered, root, name)
    return numbered


def append_messages(spark: SparkSession, root: str, batch: DataFrame, parents: Tables) -> DataFrame:
    """Append a batch of messages with ids after the current maximum.

    Ids follow time (nulls last), chat, author and text (nulls last); the
    batch is checked against the messages rules and its references to
    ``parents["chats"]`` and ``parents["users"]`` before anything is written.
    """
    order = [
        F.col("timestamp").asc_nulls_last(),
        F.col("chat_id").asc(),
        F.col("user_id").asc(),
        F.col("message_text").asc_nulls_last(),
    ]
    return append_with_new_ids(spark, root, "messages", batch, order, parents)


def merge_stream_games(spark: SparkSession, target: DataFrame, incoming: DataFrame, out: str) -> DataFrame:
    """Insert-if-absent merge of stream-game links, written to ``<out>/stream_games.parquet``.

    Existing pairs keep their target row; a new pair is added with its first
    incoming row. On each side the first row per pair is the earliest
    started_at, then ended_at with nulls last.
    """
    merged = insert_if_absent(
        target, incoming, ["stream_id", "game_id"], [F.col("started_at"), *nulls_last("ended_at")]
    )
    write_table(merged, out, "stream_games")
    return scan_table(spark, out, "stream_games")


def deactivate_stale(spark: SparkSession, source: str, out: str, as_of: DateLike = None, months: int = 6) -> DataFrame:
    """Write the subscriptions with stale ones marked Inactive to ``<out>/subscriptions.parquet``."""
    updated = deactivate_stale_subscriptions(read_tables(spark, source, ["subscriptions"]), as_of, months)
    write_table(updated, out, "subscriptions")
    return scan_table(spark, out, "subscriptions")


def delete_users_job(spark: SparkSession, source: str, user_ids: DataFrame, out: str) -> DataFrame:
    """Delete users with the declared cascade; write the new users and channels tables to ``out``.

    Both tables are published together; the other six tables are not
    touched. Returns user_id, outcome ('deleted', 'blocked' or 'absent') and
    channels_deleted per requested id.
    """
    result = delete_users(read_tables(spark, source), user_ids)
    write_tables_atomically(spark, {"users": result.users, "channels": result.channels}, out)
    return result.report


# Standard runs on a dataset folder, writing into fresh folders under the shared checkpoint folder.


def _scratch(spark: SparkSession, name: str) -> str:
    return storage.fresh_dir(storage.shared_dir(spark), name)


def run_load_tables(spark: SparkSession, root: str) -> DataFrame:
    return load_tables(spark, root, _scratch(spark, "loaded"))


def run_dump_tables(spark: SparkSession, root: str) -> DataFrame:
    return dump_tables(spark, root, _scratch(spark, "dump"))


def run_recreate_empty_tables(spark: SparkSession, root: str) -> DataFrame:
    """Recreate empty tables in a copy of the dataset folder, leaving the source untouched."""
    target = _scratch(spark, "recreated")
    dump_tables(spark, root, target)
    return recreate_empty_tables(spark, target)


def run_analytics_report_suite(spark: SparkSession, root: str) -> DataFrame:
    return analytics_report_suite(spark, root, _scratch(spark, "reports"))


def run_deactivate_stale_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return deactivate_stale(spark, root, _scratch(spark, "deactivated"), as_of=reports.REPORT_AS_OF)


def run_assign_ids(spark: SparkSession, root: str) -> DataFrame:
    storage.ensure_checkpoint_dir(spark)
    return number_messages(scan_table(spark, root, "messages"))


# Sample size and seed of the standard broadcast sample.
SAMPLE_STREAMS = 1_000
SAMPLE_SEED = 0


def run_sample_streams_exact(spark: SparkSession, root: str) -> DataFrame:
    return sample_exact(scan_table(spark, root, "streams"), SAMPLE_STREAMS, SAMPLE_SEED, "stream_id")


def run_load_valid_rows(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_valid_rows(spark, root, _scratch(spark, "valid"))


def run_archive_old_messages(spark: SparkSession, root: str) -> DataFrame:
    return archive.archive_old_messages(spark, root, _scratch(spark, "archived"), as_of=reports.REPORT_AS_OF)


def run_apply_subscription_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes.apply_subscription_changes(spark, root, _scratch(spark, "changed"))


def run_merge_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.merge_duplicate_accounts(spark, root, _scratch(spark, "merged"))


# Phrases of the standard message search.
SEARCH_PHRASES = ("good night", "gg wp", "спасибо")


def run_message_search(spark: SparkSession, root: str) -> DataFrame:
    index = _scratch(spark, "message-words")
    phrases.write_index(scan_table(spark, root, "messages"), index)
    return phrases.find_phrases(spark, index, SEARCH_PHRASES)
