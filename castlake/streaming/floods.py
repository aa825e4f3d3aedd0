"""Alerts for chat messages whose author has sent too many within a short time, kept current as messages arrive.

Time is cut into slices as long as the span that counts. A message is kept with
its author's slice and the next one, so each slice holds all that its messages
can count, and a busy author's messages are spread over many slices. When rows
arrive, however late, only the slices that they touch are counted again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castlake.sources import storage
from castlake.streaming.live_counts import publish_updates, read_published, read_stream, stream_source

FLOOD_LIMIT = 5
FLOOD_SPAN = dt.timedelta(hours=24)
ALERT = "message_id long, user_id long, timestamp timestamp_ntz, recent_count long"

#: Microseconds since 1970 of a time without a zone, the same in every session time zone.
MICROS = (
    "datediff(timestamp, date'1970-01-01') * 86400000000 + hour(timestamp) * 3600000000 + minute(timestamp) * 60000000L"
    " + cast(extract(SECOND FROM timestamp) * 1000000 as long)"
)


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def author_slices(messages: DataFrame, span: dt.timedelta = FLOOD_SPAN) -> DataFrame:
    """Distinct messages per author and slice of time (streaming aggregate); rows without a time are left out."""
    own = F.floor(F.col("at") / F.lit(_micros(span)))
    return (
        messages.where(F.col("timestamp").isNotNull())
        .select("message_id", "user_id", "timestamp", F.expr(MICROS).alias("at"))
        .select("*", F.posexplode(F.array(own, own + 1)).alias("before", "slice"))
        .groupBy("user_id", "slice")
        .agg(F.collect_set(F.struct("message_id", "timestamp", "at", "before")).alias("sent"))
    )


def flood_alerts(slices: DataFrame, limit: int = FLOOD_LIMIT, span: dt.timedelta = FLOOD_SPAN) -> DataFrame:
    """(message_id, user_id, timestamp, recent_count) for the messages of `slices` with a count of at least `limit`.

    The count takes in the author's messages in any chat that are less than
    `span` older, those of the same instant, and the message itself.
    """
    recent = Window.partitionBy("user_id", "slice").orderBy("at").rangeBetween(1 - _micros(span), Window.currentRow)
    return (
        slices.select("user_id", "slice", F.inline("sent"))
        .withColumn("recent_count", F.count(F.lit(1)).over(recent))
        .where((F.col("before") == 0) & (F.col("recent_count") >= limit))
        .select("message_id", "user_id", "timestamp", "recent_count")
    )


def publish_alerts(
    messages: DataFrame, out: str, checkpoint: str, limit: int = FLOOD_LIMIT, span: dt.timedelta = FLOOD_SPAN, once: bool = True
) -> StreamingQuery:
    """Start writing new and raised alerts to `out`; a restart with the same checkpoint neither loses nor repeats any."""
    return publish_updates(author_slices(messages, span), out, checkpoint, once, lambda batch: flood_alerts(batch, limit, span))


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """One row per alerted message, with its latest count."""
    if not storage.exists(spark, out):
        return spark.createDataFrame([], ALERT)
    return read_published(spark, out, ["message_id"], ["user_id", "timestamp", "recent_count"])


def run_flood_alerts(spark: SparkSession, root: str) -> DataFrame:
    work = storage.fresh_dir(storage.shared_dir(spark), "stream-floods")
    stream = read_stream(spark, stream_source(root, "messages"), "messages")
    publish_alerts(stream, f"{work}/alerts", f"{work}/checkpoint").awaitTermination()
    return read_alerts(spark, f"{work}/alerts")
