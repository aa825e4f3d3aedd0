"""Consecutive surrogate ids and running totals over a global order, without a single-task window.

A window with no partition (``row_number().over(Window.orderBy(...))``)
moves every row into one task. Instead, rows are range-partitioned on the
order, sorted within partitions, and materialised once with a reliable
checkpoint so that every later pass sees the same partitions. The per-
partition row counts (one row per partition) then give each partition its
offset, and a row's id is its offset plus its position inside the
partition. Range partitioning splits a hot key value over several
partitions as long as the order has further columns to tell rows apart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castlake.sources.storage import ensure_checkpoint_dir

_PID, _POS, _OFFSET = "__pid", "__pos", "__offset"


def _cols(order_by: Sequence[Column | str]) -> list[Column]:
    return [c if isinstance(c, Column) else F.col(c) for c in order_by]


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _range_sorted(df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None) -> DataFrame:
    cols = _cols(order_by)
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(_partitions(df, num_partitions), *cols).sortWithinPartitions(*cols)


def _offsets(staged: DataFrame, value: Column) -> DataFrame:
    """Exclusive running total of ``value`` per partition id: one row per partition."""
    per_partition = staged.groupBy(_PID).agg(F.sum(value).alias("__total"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return per_partition.select(
        _PID, F.coalesce(F.sum("__total").over(before), F.lit(0)).cast("long").alias(_OFFSET)
    )


def assign_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str = "new_id",
    start: int | Column = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number every row start, start + 1, ... in ``order_by`` order, with no gaps.

    ``start`` may be a literal or a scalar-subquery column (for example the
    current maximum id plus one). Rows that tie on the whole order get
    distinct ids in an unspecified order; callers order by enough columns
    that tied rows are identical. The result is materialised, so its ids do
    not change when it is read again.
    """
    staged = (
        _range_sorted(df, order_by, num_partitions)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint()
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's position within its partition in the lower 33.
    position = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    offsets = _offsets(staged, F.lit(1))
    # One row per partition: the broadcast is bounded by the partition count.
    base = start if isinstance(start, Column) else F.lit(int(start))
    return (
        staged.join(F.broadcast(offsets), _PID)
        .withColumn(id_col, (base + F.col(_OFFSET) + position).cast("long"))
        .drop(_PID, _POS, _OFFSET)
    )


def running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows strictly before this one in ``order_by``.

    Partition totals are combined on one row per partition; inside a
    partition the sum is accumulated over Arrow batches with pandas, in the
    partition's sorted order.
    """
    staged = (
        _range_sorted(df, order_by, num_partitions)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint()
    )
    offsets = _offsets(staged, F.col(value_col))
    schema = T.StructType(staged.schema.fields + [T.StructField(out_col, T.LongType(), False)])

    def local_prefix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = 0
        for pdf in batches:
            values = pdf[value_col].fillna(0).astype("int64")
            inclusive = values.cumsum() + carried
            pdf[out_col] = (inclusive - values).astype("int64")
            if len(pdf):
                carried = int(inclusive.iloc[-1])
            yield pdf

    local = staged.mapInPandas(local_prefix, schema)
    return (
        local.join(F.broadcast(offsets), _PID)
        .withColumn(out_col, (F.col(out_col) + F.col(_OFFSET)).cast("long"))
        .drop(_PID, _OFFSET)
    )


def key_index(df: DataFrame, key: str, index_col: str = "idx") -> tuple[DataFrame, int]:
    """Distinct values of ``key`` numbered 0..K-1 in key order, and K.

    Used to draw a key uniformly: draw an index in 0..K-1 and join on it.
    The keys need not be dense or start at 1.
    """
    indexed = assign_ids(df.select(key).where(F.col(key).isNotNull()).distinct(), [key], index_col, start=0)
    return indexed, indexed.count()


@dataclass(frozen=True)
class KeyIndex:
    """The distinct values of one integer key column, numbered 0..size-1 in key order.

    When the keys are a dense range ``first, first + 1, ...`` a key is its
    number plus ``first`` and no table is kept, so mapping numbers to keys
    needs no join; otherwise ``table`` holds (key, __idx) pairs.
    """

    size: int
    key: str
    first: int | None = None
    table: DataFrame | None = None

    def key_of(self, df: DataFrame, index_col: str, out_col: str) -> DataFrame:
        """Add ``out_col``: the key numbered by ``index_col``."""
        if self.first is not None:
            return df.withColumn(out_col, (F.col(index_col) + F.lit(self.first)).cast("long"))
        pairs = self.table.select(F.col(self.key).alias(out_col), F.col("__idx").alias(index_col))
        return df.join(pairs, index_col)

    def index_of(self, df: DataFrame, key_col: str, out_col: str) -> DataFrame:
        """Add ``out_col``: the number of the key in ``key_col``."""
        if self.first is not None:
            return df.withColumn(out_col, (F.col(key_col) - F.lit(self.first)).cast("long"))
        pairs = self.table.select(F.col(self.key).alias(key_col), F.col("__idx").alias(out_col))
        return df.join(pairs, key_col)

    def head(self, spark, n: int, index_col: str, key_col: str) -> DataFrame:
        """The first ``n`` keys in key order with their numbers."""
        if self.first is not None:
            ids = spark.range(0, min(int(n), self.size))
            return ids.select(F.col("id").alias(index_col), (F.col("id") + F.lit(self.first)).alias(key_col))
        return self.table.where(F.col("__idx") < int(n)).select(
            F.col("__idx").alias(index_col), F.col(self.key).alias(key_col)
        )


def index_keys(df: DataFrame, key: str) -> KeyIndex:
    """Number the distinct non-null values of ``key``; one aggregate job tells whether they are dense."""
    keys = df.select(key).where(F.col(key).isNotNull())
    stats = keys.agg(F.count_distinct(key).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    size = int(stats.n)
    if size and stats.hi - stats.lo + 1 == size:
        return KeyIndex(size, key, first=int(stats.lo))
    table = assign_ids(keys.distinct(), [key], "__idx", start=0)
    return KeyIndex(size, key, table=table)
