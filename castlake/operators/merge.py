"""Insert-if-absent merge of rows keyed by a declared key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order_by`` order.

    Written as a ``min`` over a struct of the order columns and the row, so
    Spark aggregates map-side before it shuffles: a key held by many rows
    sends one partial row per task, though each task sorts its rows by key.
    """
    others = [c for c in df.columns if c not in key]
    ordered = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_by)], *[F.col(c) for c in others])
    best = df.groupBy(*key).agg(F.min(ordered).alias("__best"))
    return best.select(*key, *[F.col(f"__best.{c}").alias(c) for c in others])


def insert_if_absent(
    target: DataFrame, incoming: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Merge ``incoming`` into ``target``: keys already in the target keep their target row.

    Within each side the first row per key in ``order_by`` order is kept;
    a key from ``incoming`` is added only when the target does not have it.
    """
    side = F.lit(0)
    tagged = target.withColumn("__side", side).unionByName(incoming.withColumn("__side", F.lit(1)))
    merged = first_per_key(tagged, key, [F.col("__side"), *order_by])
    return merged.drop("__side").select(*target.columns)


def nulls_last(col: str) -> list[Column]:
    """Order columns that sort ``col`` ascending with nulls after every value."""
    return [F.col(col).isNull(), F.col(col)]
