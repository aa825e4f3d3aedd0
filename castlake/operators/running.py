"""Running totals per key that do not put all rows of a busy key into one task.

The rows of a key are cut into slices along the order. Each slice is first
reduced to one row, what lies before it is carried forward over those few rows,
and only the rows of one slice are sorted together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_START = Window.unboundedPreceding


def running(
    df: DataFrame,
    keys: Sequence[str],
    slice_of: Column,
    order: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    upto: str = "row",
) -> DataFrame:
    """Add columns that total all rows of the same key up to each row.

    `sums` adds running sums and `latest` running maxima, each as new column
    name -> value. `slice_of` must not fall while `order` rises. `upto` tells
    where a total ends: "row" takes the row itself in, "peers" also those equal
    to it in `order`, and "before" neither. A sum over no rows is 0, a maximum
    null. Rows with a null key or slice are left out; no other is.
    """
    sums, latest = dict(sums or {}), dict(latest or {})
    sliced = df.withColumn("__slice", slice_of)
    sliced = sliced.where(" and ".join(f"`{c}` is not null" for c in [*keys, "__slice"]))
    group = [*keys, "__slice"]
    parts = sliced.groupBy(*group).agg(
        *[F.sum(v).alias(n) for n, v in sums.items()], *[F.max(v).alias(n) for n, v in latest.items()]
    )
    earlier = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(_START, -1)
    carried = parts.select(
        *group,
        *[F.sum(n).over(earlier).alias(f"__{n}") for n in sums],
        *[F.max(n).over(earlier).alias(f"__{n}") for n in latest],
    )
    within = Window.partitionBy(*group).orderBy(*order)
    within = within.rangeBetween(_START, 0) if upto == "peers" else within.rowsBetween(_START, 0 if upto == "row" else -1)
    zero = F.lit(0)
    return (
        sliced.join(carried, group)
        .withColumns(
            {n: F.coalesce(f"__{n}", zero) + F.coalesce(F.sum(v).over(within), zero) for n, v in sums.items()}
            | {n: F.greatest(f"__{n}", F.max(v).over(within)) for n, v in latest.items()}
        )
        .select(*df.columns, *sums, *latest)
    )


def salted_join(many: DataFrame, few: DataFrame, key: str, spread_by: str, salts: int = 16) -> DataFrame:
    """Left join of `many` with `few`, where a third of `many` may hold one value of `key`.

    The rows of each key are dealt over `salts` tasks by `spread_by`, and the
    rows of `few`, which must be much fewer, are copied for each of them.
    """
    copies = few.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    dealt = many.withColumn("__salt", F.pmod(F.hash(spread_by), F.lit(salts)))
    return dealt.join(copies, [key, "__salt"], "left").drop("__salt")
