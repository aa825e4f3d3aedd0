"""Moving old chat messages into an archive by month, in steps that a stopped run can finish later."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.functions.dates import DateLike, months_before
from castlake.sources import storage
from castlake.sources.tables import scan_before, scan_table, table_path, write_by_month

ARCHIVE = "message_archive"
_PENDING = "message_archive_pending"


def finish_archiving(spark: SparkSession, root: str) -> None:
    """Carry out the moves that an earlier run prepared but did not finish; does nothing if there are none.

    A prepared move is a folder holding the new messages table and the rows to
    add to the archive. Each part is put in place by one rename, and a part that
    is no longer there has been placed already.
    """
    pending = f"{root.rstrip('/')}/{_PENDING}"
    for batch in storage.children(spark, pending):
        ready = f"{pending}/{batch}"
        parts = storage.children(spark, ready)
        if "archive" in parts:
            storage.rename(spark, f"{ready}/archive", f"{root.rstrip('/')}/{ARCHIVE}/{batch}")
        if "messages" in parts:
            live = table_path(root, "messages")
            if storage.exists(spark, live):
                storage.rename(spark, live, f"{root.rstrip('/')}/messages.replaced/{batch}")
            storage.rename(spark, f"{ready}/messages", live)


def archive_old_messages(
    spark: SparkSession, source: str, root: str, as_of: DateLike = None, months: int = 6
) -> DataFrame:
    """Move messages sent before `months` calendar months ago out of the messages table; returns (month, n_rows) moved.

    Reads the messages of `source`. The rest of them becomes the messages table
    of `root`, stored by month, and the moved rows are added to
    `<root>/message_archive`, which can be read month by month. `source` and
    `root` may be the same folder. Messages without a time stay, and repeated
    rows are moved as often as they are stored.

    Both tables are written in full beside the others first. One rename then
    marks them as ready, and from there on the next run, or
    `finish_archiving`, completes what a stopped run has left, so no row is lost
    or doubled. The replaced messages table is kept in `messages.replaced`.
    """
    finish_archiving(spark, root)
    cutoff = months_before(as_of, months)
    old = scan_before(spark, source, "messages", "timestamp", cutoff)
    batch = f"batch=b{uuid.uuid4().hex}"
    if old.isEmpty() and storage.exists(spark, table_path(root, "messages")):
        return spark.createDataFrame([], "month date, n_rows long")
    staging = storage.fresh_dir(f"{root.rstrip('/')}/{ARCHIVE}_staging", "run")
    write_by_month(old, f"{staging}/archive", "timestamp")
    kept = scan_table(spark, source, "messages").where((F.col("timestamp") >= cutoff) | F.col("timestamp").isNull())
    write_by_month(kept, f"{staging}/messages", "timestamp")
    storage.rename(spark, staging, f"{root.rstrip('/')}/{_PENDING}/{batch}")
    finish_archiving(spark, root)
    return read_archive(spark, root).where(F.col("batch") == batch.split("=")[1]).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All archived messages with their `batch` and `month`; a filter on month reads only its folders."""
    schema = "message_id long, chat_id long, user_id long, message_text string, timestamp timestamp_ntz, batch string, month date"
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{ARCHIVE}")
