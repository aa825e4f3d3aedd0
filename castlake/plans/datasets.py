"""Whole synthetic datasets in two profiles, and generator runs sized from an existing dataset.

:func:`generate_dataset` builds the eight tables parents first, materialises
each one once with a reliable checkpoint (so later tables, validation and
the write all see the same rows without regenerating them), validates all
eight, and only then publishes them together. If any rule is broken it
raises and nothing is published.

The functions named after single generators take ``(spark, root)``: they
generate as many rows as the dataset at ``root`` holds in the matching
table (and draw parents from that dataset's tables where the generator
reads parents), with the standard seed and reporting date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castlake.operators import integrity
from castlake.plans import generate_sampled as G
from castlake.plans import generate_sequential as S
from castlake.plans.jobs import row_counts
from castlake.schema import TABLE_ORDER
from castlake.sources import storage
from castlake.sources.tables import conform, scan_table, write_tables_atomically

# Standard seed and reporting time of generated data.
SEED = 0
AS_OF = "2025-12-31T00:00:00"

# Table sizes at scale 1, as configured by the two original loaders.
SEQUENTIAL_SIZES = {
    "users": 1_000_000,
    "channels": 1_000_000,
    "messages": 1_000_000,
    "games": 1_000,
    "streams": 100_000,
    "subscriptions": 500_000,
    "stream_games_streams": 1_000,
    "stream_games_games": 100,
}
SAMPLED_SIZES = {
    "users": 200_000,
    "games": 100_000,
    "streams": 100_000,
    "messages": 200_000,
    "subscriptions": 500_000,
    "stream_games": 100_000,
}
MIN_FOLLOWERS, MAX_FOLLOWERS = 50, 10_000


def _size(base: int, scale: float) -> int:
    return max(1, round(base * scale))


def _keep(df: DataFrame, name: str) -> DataFrame:
    return conform(df, name).checkpoint()


def sequential_tables(spark: SparkSession, scale: float = 1.0, seed: int = SEED, as_of=AS_OF) -> dict[str, DataFrame]:
    """The eight tables of the set-based profile, parents first, each materialised once."""
    storage.ensure_checkpoint_dir(spark)
    z = {k: _size(v, scale) for k, v in SEQUENTIAL_SIZES.items()}
    t: dict[str, DataFrame] = {}
    t["users"] = _keep(S.seq_users(spark, z["users"], seed, as_of), "users")
    t["channels"] = _keep(S.seq_channels(spark, z["channels"], seed), "channels")
    t["chats"] = _keep(S.seq_chats(t["channels"], seed), "chats")
    t["messages"] = _keep(S.seq_messages(t["chats"], t["users"], z["messages"], seed, as_of), "messages")
    t["games"] = _keep(S.seq_games(spark, z["games"]), "games")
    t["streams"] = _keep(S.seq_streams(t["channels"], z["streams"], seed, as_of), "streams")
    t["subscriptions"] = _keep(
        S.seq_subscriptions(t["users"], t["channels"], z["subscriptions"], seed, as_of), "subscriptions"
    )
    t["stream_games"] = _keep(
        S.seq_stream_games(
            t["streams"], t["games"], z["stream_games_streams"], min(100, z["games"]), seed, as_of
        ),
        "stream_games",
    )
    return {n: t[n] for n in TABLE_ORDER}


def sampled_tables(spark: SparkSession, scale: float = 1.0, seed: int = SEED, as_of=AS_OF) -> dict[str, DataFrame]:
    """The eight tables of the sampled profile, parents first, each materialised once."""
    storage.ensure_checkpoint_dir(spark)
    z = {k: _size(v, scale) for k, v in SAMPLED_SIZES.items()}
    t: dict[str, DataFrame] = {}
    t["users"] = _keep(G.gen_users(spark, z["users"], seed, as_of), "users")
    t["channels"] = _keep(G.gen_channels(t["users"], seed), "channels")
    t["chats"] = _keep(G.gen_chats(t["channels"], seed), "chats")
    t["games"] = _keep(G.gen_games(spark, z["games"], seed), "games")
    t["streams"] = _keep(G.gen_streams(t["channels"], z["streams"], seed, as_of), "streams")
    t["messages"] = _keep(G.gen_messages(t["chats"], t["users"], z["messages"], seed, as_of), "messages")
    t["subscriptions"] = _keep(
        G.gen_subscriptions(
            t["users"], t["channels"], z["subscriptions"], MIN_FOLLOWERS, MAX_FOLLOWERS, seed, as_of
        ),
        "subscriptions",
    )
    t["stream_games"] = _keep(G.gen_stream_games(t["streams"], t["games"], z["stream_games"], seed, as_of), "stream_games")
    return {n: t[n] for n in TABLE_ORDER}


def generate_dataset(
    spark: SparkSession, profile: str, target: str, scale: float = 1.0, seed: int = SEED, as_of=AS_OF
) -> DataFrame:
    """Generate, validate and publish all eight tables; returns table_name and n_rows read back."""
    build = {"sequential": sequential_tables, "sampled": sampled_tables}.get(profile)
    if build is None:
        raise ValueError(f"unknown profile {profile!r}; use 'sequential' or 'sampled'")
    tables = build(spark, scale, seed, as_of)
    integrity.assert_valid(tables)
    write_tables_atomically(spark, tables, target)
    return row_counts(spark, target, TABLE_ORDER)


def _rows(spark: SparkSession, root: str, name: str) -> int:
    return scan_table(spark, root, name).count()


def _scale_of(spark: SparkSession, root: str, users_at_scale_1: int) -> float:
    return _rows(spark, root, "users") / users_at_scale_1


def generate_sequential_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The set-based profile at the scale whose user count matches the dataset at ``root``."""
    scale = _scale_of(spark, root, SEQUENTIAL_SIZES["users"])
    target = storage.fresh_dir(storage.shared_dir(spark), "sequential")
    return generate_dataset(spark, "sequential", target, scale)


def generate_sampled_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The sampled profile at the scale whose user count matches the dataset at ``root``."""
    scale = _scale_of(spark, root, SAMPLED_SIZES["users"])
    target = storage.fresh_dir(storage.shared_dir(spark), "sampled")
    return generate_dataset(spark, "sampled", target, scale)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, root, name)


def _ready(spark: SparkSession) -> None:
    storage.ensure_checkpoint_dir(spark)


def seq_users(spark: SparkSession, root: str) -> DataFrame:
    return S.seq_users(spark, _rows(spark, root, "users"), SEED, AS_OF)


def seq_channels(spark: SparkSession, root: str) -> DataFrame:
    return S.seq_channels(spark, _rows(spark, root, "channels"), SEED)


def seq_chats(spark: SparkSession, root: str) -> DataFrame:
    _ready(spark)
    return S.seq_chats(_t(spark, root, "channels"), SEED)


def seq_messages(spark: SparkSession, root: str) -> DataFrame:
    _ready(spark)
    return S.seq_messages(_t(spark, root, "chats"), _t(spark, root, "users"), _rows(spark, root, "messages"), SEED, AS_OF)


def seq_games(spark: SparkSession, root: str) -> DataFrame:
    return S.seq_games(spark, _rows(spark, root, "games"))


def seq_streams(spark: SparkSession, root: str) -> DataFrame:
    _ready(spark)
    return S.seq_streams(_t(spark, root, "channels"), _rows(spark, root, "streams"), SEED, AS_OF)


def seq_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    _ready(spark)
    return S.seq_subscriptions(
        _t(spark, root, "users"), _t(spark, root, "channels"), _rows(spark, root, "subscriptions"), SEED, AS_OF
    )


def seq_stream_games(spark: SparkSession, root: str) -> DataFrame:
    _ready(spark)
    return S.seq_stream_games(_t(spark, root, "streams"), _t(spark, root, "games"), 1_000, 100, SEED, AS_OF)


def gen_users(spark: SparkSession, root: str) -> DataFrame:
    return G.gen_users(spark, _rows(spark, root, "users"), SEED, AS_OF)


def gen_channels(spark: SparkSession, root: str) -> DataFrame:
    """One channel per user of the dataset, with names that avoid the dataset's existing channel names."""
    _ready(spark)
    return G.gen_channels(_t(spark, root, "users"), SEED, existing_names=_t(spark, root, "channels"))


def gen_chats(spark: SparkSession, root: str) -> DataFrame:
    _ready(spark)
    return G.gen_chats(_t(spark, root, "channels"), SEED)


def gen_games(spark: SparkSession, root: str) -> DataFrame:
    return G.gen_games(spark, _rows(spark, root, "games"), SEED)


def gen_streams(spark: SparkSession, root: str) -> DataFrame:
    _ready(spark)
    return G.gen_streams(_t(spark, root, "channels"), _rows(spark, root, "streams"), SEED, AS_OF)


def gen_messages(spark: SparkSession, root: str) -> DataFrame:
    _ready(spark)
    return G.gen_messages(_t(spark, root, "chats"), _t(spark, root, "users"), _rows(spark, root, "messages"), SEED, AS_OF)


def gen_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    _ready(spark)
    return G.gen_subscriptions(
        _t(spark, root, "users"),
        _t(spark, root, "channels"),
        _rows(spark, root, "subscriptions"),
        MIN_FOLLOWERS,
        MAX_FOLLOWERS,
        SEED,
        AS_OF,
    )


def gen_stream_games(spark: SparkSession, root: str) -> DataFrame:
    _ready(spark)
    return G.gen_stream_games(
        _t(spark, root, "streams"), _t(spark, root, "games"), _rows(spark, root, "stream_games"), SEED, AS_OF
    )
