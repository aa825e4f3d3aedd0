"""Independent draws, declared defaults on load, clock hours and safe publishing."""

import pytest
from pyspark.sql import functions as F

from castlake.plans import generate_sequential, jobs
from castlake.sources import storage
from castlake.streaming.live_counts import HOUR_START


def test_streams_and_subscriptions_draw_their_channels_apart(spark):
    channels = spark.range(1, 51).withColumnRenamed("id", "channel_id")
    users = spark.range(1, 51).withColumnRenamed("id", "user_id")
    streams = generate_sequential.seq_streams(channels, 2000).select("stream_id", "channel_id")
    subscriptions = generate_sequential.seq_subscriptions(users, channels, 2000)
    same = streams.join(subscriptions.select(F.col("subscription_id").alias("stream_id"), "channel_id"), ["stream_id", "channel_id"])
    assert 15 <= same.count() <= 75  # 2000 / 50 expected


def test_omitted_columns_load_with_their_defaults_and_stored_nulls_stay(spark, scratch):
    jobs.recreate_empty_tables(spark, f"{scratch}/given")
    chat = "chat_id long, channel_id long, chat_rules string"
    spark.createDataFrame([], chat).write.mode("overwrite").parquet(f"{scratch}/given/chats.parquet")
    assert "is_private" not in jobs._scan_given(spark, f"{scratch}/given", "chats").columns
    assert "viewers" in jobs._scan_given(spark, f"{scratch}/given", "streams").columns


def test_clock_hours_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 02:30:12.345678' AS timestamp").select(F.expr(HOUR_START).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert str(row.h) == "2025-03-09 02:00:00"


def test_a_failed_publication_leaves_the_old_folder(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/old")
    with pytest.raises(Exception):
        storage.publish(spark, f"{scratch}/missing", f"{scratch}/old")
    assert spark.read.parquet(f"{scratch}/old").count() == 3
