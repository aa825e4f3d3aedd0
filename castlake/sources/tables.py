"""Reading and writing the platform tables as Parquet.

A dataset is a folder holding one Parquet table per name, at
``<root>/<name>.parquet``. Reads always apply the declared schema, so column
order and types are fixed whatever the files say and timestamps stay
zone-free. Writes cast to the declared schema first.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.schema import TABLE_ORDER, spec
from castlake.sources import storage


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows and columns of one table, with its declared names and types."""
    s = spec(name)
    return spark.read.schema(s.schema).parquet(table_path(root, name)).select(*s.column_names)


def write_by_month(df: DataFrame, path: str, column: str) -> None:
    """Write rows into one folder per calendar month of the time in `column`; rows without a time get their own.

    Rows are sent to their month's writers first, a busy month to several, so
    that the number of files does not grow with months times tasks.
    """
    dealt = df.withColumn("month", F.trunc(F.col(column).cast("date"), "month"))
    dealt.repartition("month", F.pmod(F.hash(*df.columns), F.lit(8))).write.partitionBy("month").parquet(path)


def scan_before(spark: SparkSession, root: str, name: str, column: str, cutoff: Column) -> DataFrame:
    """The rows of a table whose time in `column` is before `cutoff`.

    Where the table is stored by month, months after the cutoff are not read.
    """
    s = spec(name)
    rows = spark.read.schema(s.schema).parquet(table_path(root, name)).where(F.col(column) < cutoff)
    if "month" in rows.columns:
        rows = rows.where(F.col("month") <= F.trunc(cutoff.cast("date"), "month"))
    return rows.select(*s.column_names)


def read_tables(spark: SparkSession, root: str, names: Iterable[str] = TABLE_ORDER) -> dict[str, DataFrame]:
    """Lazy scans of several tables; nothing is read until a query runs."""
    return {n: scan_table(spark, root, n) for n in names}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in declared order, cast to declared types."""
    s = spec(name)
    missing = [c for c in s.column_names if c not in df.columns]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    return df.select([F.col(c).cast(t).alias(c) for c, t in s.columns])


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists") -> str:
    """Write one table with its declared schema; returns the table's path."""
    path = table_path(root, name)
    conform(df, name).write.mode(mode).parquet(path)
    return path


def replace_table(df: DataFrame, root: str, name: str) -> str:
    """Drop the table if present and write it again with its declared schema.

    Spark cannot overwrite files it is still reading, so ``df`` must not be
    read from the same table; write derived tables to a new folder instead.
    """
    return write_table(df, root, name, mode="overwrite")


def append_rows(df: DataFrame, root: str, name: str) -> str:
    """Add rows to a table as new files; existing files are not rewritten."""
    return write_table(df, root, name, mode="append")


def write_tables_atomically(spark: SparkSession, tables: Mapping[str, DataFrame], target: str) -> None:
    """Publish several tables together: all of them appear at ``target`` or none does.

    Every table is first written into a staging folder beside the target; only
    when all writes have succeeded is the staging folder moved to ``target`` in
    one rename. A job that dies part-way leaves only an unpublished staging
    folder, so a rerun starts clean and never sees a half-written dataset. An
    existing target is moved aside (not deleted) before the new one is put in
    place, and moved back if that fails.
    """
    staging = storage.fresh_dir(target.rstrip("/") + ".staging", "run")
    for name, df in tables.items():
        write_table(df, staging, name)
    storage.publish(spark, staging, target)
