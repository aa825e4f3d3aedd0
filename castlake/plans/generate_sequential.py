"""Set-based synthetic tables: templated text, sequential ids, seeded random parents and times.

Each generator starts from ``spark.range`` (or a parent table) and uses only
column expressions, so rows are produced in parallel with nothing passing
through the driver. Random values come from :mod:`castlake.functions.draws`
and depend only on ``seed`` and the row's key, never on the cluster layout.

Random parent keys are drawn uniformly from the parent table's distinct
keys: each child row draws a number in 0..K-1. Dense ids map back to a key
by arithmetic, with no join; other keys are numbered once and joined on the
drawn number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.functions import draws as D
from castlake.functions.words import GENRES
from castlake.operators.ids import assign_ids, index_keys, key_index
from castlake.operators.sampling import sample_exact


def id_range(spark: SparkSession, n: int, col: str, rows_per_partition: int = 2_000_000) -> DataFrame:
    """Ids 1..n (both ends included), spread over enough partitions for ``n``."""
    parts = max(spark.sparkContext.defaultParallelism, -(-int(n) // rows_per_partition))
    return spark.range(1, int(n) + 1, numPartitions=parts).select(F.col("id").alias(col))


def draw_parent(
    children: DataFrame, parents: DataFrame, parent_key: str, out_col: str, seed: int, tag: str, child_key: str
) -> DataFrame:
    """Add ``out_col``: a parent key drawn uniformly (with replacement) per child row."""
    index = index_keys(parents, parent_key)
    if index.size == 0:
        raise ValueError(f"cannot draw {out_col}: the parent table has no {parent_key}")
    drawn = children.withColumn("__idx", F.pmod(D.h(seed, tag, child_key), F.lit(index.size)))
    return index.key_of(drawn, "__idx", out_col).drop("__idx")


def days_back(as_of, days: int, seed: int, tag: str, *keys) -> F.Column:
    """``as_of`` minus a rounded uniform number of whole days in 0..days."""
    return F.timestamp_add("DAY", -D.rounded_uniform(seed, tag, days, *keys), D.ts_literal(as_of))


def seq_users(spark: SparkSession, n: int = 1_000_000, seed: int = 0, as_of="2025-12-31") -> DataFrame:
    """Users 1..n: user_<i>, user<i>@example.com, login_<i>, md5 of password<i>, registered up to a year back."""
    i = F.col("user_id").cast("string")
    return id_range(spark, n, "user_id").select(
        "user_id",
        F.concat(F.lit("user_"), i).alias("username"),
        F.concat(F.lit("user"), i, F.lit("@example.com")).alias("email"),
        F.concat(F.lit("login_"), i).alias("login"),
        F.md5(F.concat(F.lit("password"), i)).alias("password"),
        days_back(as_of, 365, seed, "users.registered", "user_id").alias("registration_date"),
    )


def seq_channels(spark: SparkSession, n: int = 1_000_000, seed: int = 0) -> DataFrame:
    """Channels 1..n named Channel_<i>, channel i owned by user i."""
    i = F.col("channel_id").cast("string")
    return id_range(spark, n, "channel_id").select(
        "channel_id",
        F.concat(F.lit("Channel_"), i).alias("channel_name"),
        F.concat(F.lit("Description for Channel "), i).alias("channel_description"),
        F.col("channel_id").alias("user_id"),
    )


def seq_chats(channels: DataFrame, seed: int = 0) -> DataFrame:
    """One chat per channel row, numbered by ascending channel id, private with probability one half."""
    numbered = assign_ids(channels.select("channel_id"), ["channel_id"], "chat_id", start=1)
    return numbered.select(
        "chat_id",
        "channel_id",
        F.concat(F.lit("Chat rules for channel "), F.col("channel_id").cast("string")).alias("chat_rules"),
        D.coin(seed, "chats.private", "channel_id").alias("is_private"),
    )


def seq_messages(
    chats: DataFrame, users: DataFrame, n: int = 1_000_000, seed: int = 0, as_of="2025-12-31"
) -> DataFrame:
    """Messages 1..n in a random chat by a random user, sent 0..525,600 whole minutes before as_of."""
    spark = chats.sparkSession
    base = id_range(spark, n, "message_id")
    base = draw_parent(base, chats, "chat_id", "chat_id", seed, "messages.chat", "message_id")
    base = draw_parent(base, users, "user_id", "user_id", seed, "messages.author", "message_id")
    minutes = D.rounded_uniform(seed, "messages.sent", 525_600, "message_id")
    return base.select(
        "message_id",
        "chat_id",
        "user_id",
        F.concat(F.lit("Sample message text "), F.col("message_id").cast("string")).alias("message_text"),
        F.timestamp_add("MINUTE", -minutes, D.ts_literal(as_of)).alias("timestamp"),
    )


def seq_games(spark: SparkSession, n: int = 1_000) -> DataFrame:
    """Games 1..n named Game_<i>; the genre cycles with i mod 5. Nothing is random."""
    genre = F.element_at(F.array(*[F.lit(g) for g in GENRES]), (F.col("game_id") % 5 + 1).cast("int"))
    return id_range(spark, n, "game_id").select(
        "game_id",
        F.concat(F.lit("Game_"), F.col("game_id").cast("string")).alias("game_name"),
        genre.alias("genre"),
    )


def seq_streams(channels: DataFrame, n: int = 100_000, seed: int = 0, as_of="2025-12-31") -> DataFrame:
    """Broadcasts 1..n on random channels with random start, optional end, status and viewers."""
    base = draw_parent(
        id_range(channels.sparkSession, n, "stream_id"), channels, "channel_id", "channel_id", seed, "streams.channel",
        "stream_id",
    )
    ended = D.coin(seed, "streams.has_end", "stream_id")
    return base.select(
        "stream_id",
        "channel_id",
        F.concat(F.lit("Stream Title "), F.col("stream_id").cast("string")).alias("stream_title"),
        days_back(as_of, 365, seed, "streams.start", "stream_id").alias("start_datetime"),
        F.when(ended, days_back(as_of, 180, seed, "streams.end", "stream_id")).alias("end_datetime"),
        F.when(D.coin(seed, "streams.status", "stream_id"), "Active").otherwise("Completed").alias("status"),
        D.rounded_uniform(seed, "streams.viewers", 1_000, "stream_id").alias("viewers"),
    )


def seq_subscriptions(
    users: DataFrame, channels: DataFrame, n: int = 500_000, seed: int = 0, as_of="2025-12-31"
) -> DataFrame:
    """Subscriptions 1..n between a random user and a random channel; pairs may repeat."""
    base = id_range(users.sparkSession, n, "subscription_id")
    base = draw_parent(base, users, "user_id", "user_id", seed, "subscriptions.user", "subscription_id")
    base = draw_parent(base, channels, "channel_id", "channel_id", seed, "subscriptions.channel", "subscription_id")
    return base.select(
        "subscription_id",
        "user_id",
        "channel_id",
        days_back(as_of, 365, seed, "subscriptions.date", "subscription_id").alias("subscription_date"),
        F.when(D.coin(seed, "subscriptions.status", "subscription_id"), "Active").otherwise("Inactive").alias(
            "subscription_status"
        ),
        F.when(D.coin(seed, "subscriptions.level", "subscription_id"), "Follower").otherwise("Subscriber").alias(
            "subscription_level"
        ),
    )


def seq_stream_games(
    streams: DataFrame,
    games: DataFrame,
    n_streams: int = 1_000,
    n_games: int = 100,
    seed: int = 0,
    as_of="2025-12-31",
) -> DataFrame:
    """Every pairing of a uniform sample of streams with a uniform sample of games.

    The game sample is numbered 0..g-1 and each sampled stream is expanded
    to g rows joined on that number: an equi-join whose output is exactly
    the requested product, with no cross join.
    """
    stream_ids = sample_exact(streams.select("stream_id").distinct(), n_streams, seed, "stream_id")
    game_ids = sample_exact(games.select("game_id").distinct(), n_games, seed + 1, "game_id")
    game_index, g = key_index(game_ids, "game_id", "__g")
    if g == 0:
        return streams.sparkSession.createDataFrame(
            [], "stream_id bigint, game_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz"
        )
    pairs = stream_ids.select("stream_id", F.explode(F.sequence(F.lit(0), F.lit(g - 1))).alias("__g")).join(
        game_index, "__g"
    )
    ended = D.coin(seed, "stream_games.has_end", "stream_id", "game_id")
    return pairs.select(
        "stream_id",
        "game_id",
        days_back(as_of, 365, seed, "stream_games.start", "stream_id", "game_id").alias("started_at"),
        F.when(ended, days_back(as_of, 180, seed, "stream_games.end", "stream_id", "game_id")).alias("ended_at"),
    )
