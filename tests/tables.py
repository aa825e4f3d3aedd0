"""Small hand-made platform tables for edge-case tests.

The rows are made up for the tests. Unlisted columns get plain valid
values, so each test states only what it is about.
"""

from __future__ import annotations

import datetime as dt

from castlake.schema import SPECS

T0 = dt.datetime(2024, 1, 1)


def table(spark, name: str, rows: list[dict]):
    s = SPECS[name]
    filled = []
    for i, r in enumerate(rows):
        row = {}
        for col, typ in s.columns:
            if col in r:
                row[col] = r[col]
            elif col in s.domains:
                row[col] = s.domains[col][0]
            elif typ.simpleString() == "timestamp_ntz":
                row[col] = T0
            elif typ.simpleString() == "boolean":
                row[col] = False
            elif typ.simpleString() in ("bigint", "int"):
                row[col] = i + 1
            else:
                row[col] = f"{col}_{i + 1}"
        filled.append(tuple(row[c] for c in s.column_names))
    return spark.createDataFrame(filled, s.schema)


def d(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def platform(spark, channel_names=("Alpha", "Beta", "Gamma", "Delta")) -> dict:
    """Five users (two named ann), four channels, three chats, four games, four streams."""
    users = [(1, "ann"), (2, "ann"), (3, "bo"), (4, "cy"), (5, "di")]
    channels = list(zip((10, 20, 30, 40), channel_names, (1, 2, 3, 4)))
    return {
        "users": table(spark, "users", [
            {"user_id": u, "username": n, "email": f"u{u}@example.com", "login": f"l{u}"} for u, n in users
        ]),
        "channels": table(spark, "channels", [
            {"channel_id": c, "channel_name": n, "user_id": o} for c, n, o in channels
        ]),
        "chats": table(spark, "chats", [
            {"chat_id": 100, "channel_id": 10}, {"chat_id": 101, "channel_id": 10}, {"chat_id": 200, "channel_id": 20},
        ]),
        "games": table(spark, "games", [
            {"game_id": 1, "game_name": "Chess"}, {"game_id": 2, "game_name": "Chess"},
            {"game_id": 3, "game_name": "Go"}, {"game_id": 4, "game_name": "Unplayed"},
        ]),
        "streams": table(spark, "streams", [
            {"stream_id": 1, "channel_id": 10, "stream_title": "s1", "status": "Active", "viewers": 100},
            {"stream_id": 2, "channel_id": 10, "stream_title": "s2", "status": "Completed", "viewers": 50},
            {"stream_id": 3, "channel_id": 20, "stream_title": "s3", "status": "Active", "viewers": None},
            {"stream_id": 4, "channel_id": 20, "stream_title": "s4", "status": None, "viewers": None},
        ]),
        "stream_games": table(spark, "stream_games", [
            {"stream_id": 1, "game_id": 1}, {"stream_id": 1, "game_id": 2},
            {"stream_id": 2, "game_id": 1}, {"stream_id": 3, "game_id": 3},
        ]),
        "messages": table(spark, "messages", [
            {"message_id": 1, "chat_id": 100, "user_id": 1, "message_text": "hi", "timestamp": d("2024-02-28 23:59:59")},
            {"message_id": 2, "chat_id": 100, "user_id": 3, "message_text": "привет", "timestamp": d("2024-02-29 00:00:00")},
            {"message_id": 3, "chat_id": 101, "user_id": 3, "message_text": "ok ", "timestamp": d("2024-08-01 00:00:00")},
            {"message_id": 4, "chat_id": 200, "user_id": 2, "message_text": "", "timestamp": d("2024-01-01 00:00:00")},
        ]),
        "subscriptions": table(spark, "subscriptions", [
            {"subscription_id": 1, "user_id": 1, "channel_id": 10, "subscription_date": d("2024-02-28 23:59:59"),
             "subscription_status": "Active"},
            {"subscription_id": 2, "user_id": 1, "channel_id": 10, "subscription_date": d("2024-02-29 00:00:00"),
             "subscription_status": "Inactive"},
            {"subscription_id": 3, "user_id": 2, "channel_id": 10, "subscription_date": d("2024-08-01 00:00:00"),
             "subscription_status": "Active"},
            {"subscription_id": 4, "user_id": 3, "channel_id": 30, "subscription_date": d("2024-01-01 00:00:00"),
             "subscription_status": "Inactive"},
        ]),
    }
