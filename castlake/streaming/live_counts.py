"""Counts kept current while rows arrive, as Structured Streaming queries.

Arriving rows are read from Parquet files with the table's declared schema.
Repeated deliveries of a row are dropped by id with streaming
deduplication, whose state lives in the checkpoint. Rows are counted by the id
they carry; names are joined to the counts when the published table is read, so
a busy chat or channel never meets a join row by row.

No event-time watermark is used: rows can arrive weeks late and a few carry
times years in the future, and a watermark driven by such times would drop
every ordinary row after them. Late rows therefore always count, at the
price of keeping state for every id and group. On large deployments use
the RocksDB state store provider so that state spills to local disk and is
snapshotted to the checkpoint folder.

Results are published as an update log: each micro-batch writes the groups
it changed to ``<out>/batch_id=<n>``, overwriting that folder if the batch
is replayed after a failure, so publishing is idempotent.
:func:`read_published` returns the current value of every group. The
checkpoint records which batches are committed, so a restarted query
neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castlake.schema import spec
from castlake.sources import storage
from castlake.sources.tables import scan_table


def stream_source(root: str, name: str) -> str:
    """A path pattern matching the files of ``<root>/<name>.parquet``, whether it is a file or a folder."""
    return f"{root.rstrip('/')}/{name}[.]parquet"


def read_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of table ``name`` arriving as Parquet files at ``source``, oldest files first."""
    reader = spark.readStream.schema(spec(name).schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def chat_message_counts(messages: DataFrame) -> DataFrame:
    """Distinct messages per chat (streaming aggregate)."""
    return (
        messages.select("message_id", "chat_id")
        .dropDuplicates(["message_id"])
        .groupBy("chat_id")
        .agg(F.count(F.lit(1)).alias("message_count"))
    )


def channel_message_counts(per_chat: DataFrame, chats: DataFrame, channels: DataFrame) -> DataFrame:
    """Messages per channel name, from the published counts of :func:`chat_message_counts`."""
    return (
        per_chat.join(chats.select("chat_id", "channel_id"), "chat_id")
        .join(channels.select("channel_id", "channel_name"), "channel_id")
        .groupBy("channel_name")
        .agg(F.sum("message_count").alias("message_count"))
    )


def chat_avg_message_length(messages: DataFrame) -> DataFrame:
    """Mean text length in characters per chat over distinct messages (streaming aggregate)."""
    return (
        messages.select("message_id", "chat_id", F.length("message_text").alias("length"))
        .dropDuplicates(["message_id"])
        .groupBy("chat_id")
        .agg(F.avg("length").alias("avg_message_length"))
    )


def subscription_counts(subscriptions: DataFrame) -> DataFrame:
    """Distinct subscriptions per channel id (streaming aggregate)."""
    return (
        subscriptions.select("subscription_id", "channel_id")
        .dropDuplicates(["subscription_id"])
        .groupBy("channel_id")
        .agg(F.count(F.lit(1)).alias("subscriber_count"))
    )


def channel_subscriber_counts(per_channel: DataFrame, channels: DataFrame) -> DataFrame:
    """Subscriptions per channel name, from the published counts of :func:`subscription_counts`."""
    return (
        per_channel.join(channels.select("channel_id", "channel_name"), "channel_id")
        .groupBy("channel_name")
        .agg(F.sum("subscriber_count").alias("subscriber_count"))
    )


#: The clock hour of a time without a zone; truncating through a zoned time would move hours at clock changes.
HOUR_START = "timestamp - make_dt_interval(0, 0, minute(timestamp), extract(SECOND FROM timestamp))"


def hourly_chat_volume(messages: DataFrame) -> DataFrame:
    """Distinct messages per chat and clock hour of their own time; rows without a time are left out."""
    return (
        messages.where(F.col("timestamp").isNotNull())
        .select("message_id", "chat_id", "timestamp")
        .dropDuplicates(["message_id"])
        .groupBy("chat_id", F.expr(HOUR_START).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("message_count"))
    )


def publish_updates(
    counts: DataFrame,
    out: str,
    checkpoint: str,
    once: bool = True,
    finish: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Start writing the changed groups of each micro-batch to ``<out>/batch_id=<n>``.

    ``once=True`` processes everything available and stops (a scheduled
    catch-up run); otherwise the query keeps running every few seconds.
    ``finish`` turns the changed groups into the rows to write.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_published(spark: SparkSession, out: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current value of every group in an update log: its row from the latest batch."""
    log = spark.read.parquet(out)
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("__v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def dedupe_messages(messages: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each message id's first delivery to Parquet files in ``out``, exactly once.

    The file sink records committed files in ``<out>/_spark_metadata``;
    readers of ``out`` see only committed files, so a replayed batch after
    a restart never shows an id twice.
    """
    writer = (
        messages.dropDuplicates(["message_id"])
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Catch-up runs over a dataset folder: every stored row arrives, the query
# stops when it has processed them, and the published table is returned.


def _run_counts(spark: SparkSession, counts: DataFrame, keys: list[str], values: list[str], name: str) -> DataFrame:
    work = storage.fresh_dir(storage.shared_dir(spark), name)
    query = publish_updates(counts, f"{work}/published", f"{work}/checkpoint")
    query.awaitTermination()
    if not storage.exists(spark, f"{work}/published"):
        # Nothing arrived, so no batch was published.
        return spark.createDataFrame([], counts.select(*keys, *values).schema)
    return read_published(spark, f"{work}/published", keys, values)


def run_channel_message_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = chat_message_counts(read_stream(spark, stream_source(root, "messages"), "messages"))
    per_chat = _run_counts(spark, counts, ["chat_id"], ["message_count"], "stream-channel-messages")
    return channel_message_counts(per_chat, scan_table(spark, root, "chats"), scan_table(spark, root, "channels"))


def run_chat_avg_message_length(spark: SparkSession, root: str) -> DataFrame:
    counts = chat_avg_message_length(read_stream(spark, stream_source(root, "messages"), "messages"))
    return _run_counts(spark, counts, ["chat_id"], ["avg_message_length"], "stream-chat-length")


def run_channel_subscriber_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = subscription_counts(read_stream(spark, stream_source(root, "subscriptions"), "subscriptions"))
    per_channel = _run_counts(spark, counts, ["channel_id"], ["subscriber_count"], "stream-channel-subscribers")
    return channel_subscriber_counts(per_channel, scan_table(spark, root, "channels"))


def run_hourly_chat_volume(spark: SparkSession, root: str) -> DataFrame:
    counts = hourly_chat_volume(read_stream(spark, stream_source(root, "messages"), "messages"))
    return _run_counts(spark, counts, ["chat_id", "hour_start"], ["message_count"], "stream-hourly-volume")


def run_dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    work = storage.fresh_dir(storage.shared_dir(spark), "stream-dedupe")
    query = dedupe_messages(
        read_stream(spark, stream_source(root, "messages"), "messages"), f"{work}/clean", f"{work}/checkpoint"
    )
    query.awaitTermination()
    if not storage.exists(spark, f"{work}/clean"):
        return spark.createDataFrame([], spec("messages").schema)
    return spark.read.schema(spec("messages").schema).parquet(f"{work}/clean")
