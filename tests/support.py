"""Helpers shared by the tests: DuckDB over a dataset folder and order-free row comparison."""

from __future__ import annotations

import os

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("users", "channels", "chats", "games", "streams", "messages", "subscriptions", "stream_games", "subscription_changes")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _value(v):
    if isinstance(v, (list, tuple, dict)):
        return v
    if v is None or pd.isna(v):
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        # pandas reads SQL dates as midnight timestamps
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_value(v) for v in r) for r in pdf.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def ordered_rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_value(v) for v in r) for r in pdf.itertuples(index=False)]


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = rows(got), rows(expected)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark {only_a}; only in SQL {only_b}")


def close(a: float, b: float, rel: float = 1e-9) -> bool:
    return math.isclose(a, b, rel_tol=rel, abs_tol=rel)


def data_dir(name: str) -> str:
    """A sample dataset folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
