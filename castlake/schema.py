"""Declared schemas and integrity rules of the eight platform tables.

Every table is described once here, as a :class:`TableSpec`: column names and
Spark types in declared order, the key, and the rules a load must check
(not-null, unique, references, allowed values, length limits, defaults).
Readers, writers, the integrity jobs and the generators all take their
column lists and rules from this module, so a rule changes in one place.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

Tables = Mapping[str, DataFrame]

ID = T.LongType()
TEXT = T.StringType()
TIME = T.TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    # child column -> (parent table, parent column)
    references: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    # column -> allowed values (null always passes)
    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    # column -> limit in characters, after trailing spaces are removed
    lengths: Mapping[str, int] = field(default_factory=dict)
    # column -> value used when incoming rows omit the column
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


USERS = TableSpec(
    name="users",
    columns=(
        ("user_id", ID),
        ("username", TEXT),
        ("email", TEXT),
        ("login", TEXT),
        ("password", TEXT),
        ("registration_date", TIME),
    ),
    key=("user_id",),
    not_null=("user_id", "username", "email", "login", "password", "registration_date"),
    unique=("email", "login"),
    lengths={"username": 255, "email": 255, "login": 255, "password": 255},
)

CHANNELS = TableSpec(
    name="channels",
    columns=(
        ("channel_id", ID),
        ("channel_name", TEXT),
        ("channel_description", TEXT),
        ("user_id", ID),
    ),
    key=("channel_id",),
    not_null=("channel_id", "channel_name", "user_id"),
    unique=("channel_name", "user_id"),
    references={"user_id": ("users", "user_id")},
    lengths={"channel_name": 255},
)

GAMES = TableSpec(
    name="games",
    columns=(("game_id", ID), ("game_name", TEXT), ("genre", TEXT)),
    key=("game_id",),
    not_null=("game_id", "game_name"),
    lengths={"game_name": 255, "genre": 100},
)

STREAMS = TableSpec(
    name="streams",
    columns=(
        ("stream_id", ID),
        ("channel_id", ID),
        ("stream_title", TEXT),
        ("start_datetime", TIME),
        ("end_datetime", TIME),
        ("status", TEXT),
        ("viewers", T.IntegerType()),
    ),
    key=("stream_id",),
    not_null=("stream_id", "channel_id", "stream_title", "start_datetime"),
    references={"channel_id": ("channels", "channel_id")},
    domains={"status": ("Active", "Completed")},
    lengths={"stream_title": 255, "status": 20},
    defaults={"viewers": 0},
)

CHATS = TableSpec(
    name="chats",
    columns=(
        ("chat_id", ID),
        ("channel_id", ID),
        ("chat_rules", TEXT),
        ("is_private", T.BooleanType()),
    ),
    key=("chat_id",),
    not_null=("chat_id", "channel_id"),
    references={"channel_id": ("channels", "channel_id")},
    defaults={"is_private": False},
)

MESSAGES = TableSpec(
    name="messages",
    columns=(
        ("message_id", ID),
        ("chat_id", ID),
        ("user_id", ID),
        ("message_text", TEXT),
        ("timestamp", TIME),
    ),
    key=("message_id",),
    not_null=("message_id", "chat_id", "user_id", "message_text", "timestamp"),
    references={"chat_id": ("chats", "chat_id"), "user_id": ("users", "user_id")},
)

SUBSCRIPTIONS = TableSpec(
    name="subscriptions",
    columns=(
        ("subscription_id", ID),
        ("user_id", ID),
        ("channel_id", ID),
        ("subscription_date", TIME),
        ("subscription_status", TEXT),
        ("subscription_level", TEXT),
    ),
    key=("subscription_id",),
    not_null=("subscription_id", "user_id", "channel_id", "subscription_date"),
    references={"user_id": ("users", "user_id"), "channel_id": ("channels", "channel_id")},
    domains={
        "subscription_status": ("Active", "Inactive"),
        "subscription_level": ("Follower", "Subscriber"),
    },
    lengths={"subscription_status": 20, "subscription_level": 50},
)

STREAM_GAMES = TableSpec(
    name="stream_games",
    columns=(
        ("stream_id", ID),
        ("game_id", ID),
        ("started_at", TIME),
        ("ended_at", TIME),
    ),
    key=("stream_id", "game_id"),
    not_null=("stream_id", "game_id", "started_at"),
    references={"stream_id": ("streams", "stream_id"), "game_id": ("games", "game_id")},
)

# A log kept beside the eight tables; the integrity rules do not cover it.
SUBSCRIPTION_CHANGES = TableSpec(
    name="subscription_changes",
    columns=(
        ("change_id", ID),
        ("subscription_id", ID),
        ("changed_at", TIME),
        ("subscription_status", TEXT),
    ),
    key=("change_id",),
)

# Parents before children: the order in which a dataset is generated and loaded.
TABLE_ORDER = (
    "users",
    "channels",
    "chats",
    "games",
    "streams",
    "messages",
    "subscriptions",
    "stream_games",
)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (USERS, CHANNELS, CHATS, GAMES, STREAMS, MESSAGES, SUBSCRIPTIONS, STREAM_GAMES)
}


def spec(name: str) -> TableSpec:
    if name == SUBSCRIPTION_CHANGES.name:
        return SUBSCRIPTION_CHANGES
    try:
        return SPECS[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {', '.join(TABLE_ORDER)}") from None
