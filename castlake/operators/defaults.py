"""Declared column defaults for incoming rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.schema import spec


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add each defaulted column the incoming rows omit, filled with its declared default.

    A column that is present is left alone, so an explicit null stays null
    (a default applies to an omitted column, not to a null value). The
    result has the table's declared columns in declared order.
    """
    s = spec(table)
    out = df
    for column, value in s.defaults.items():
        if column not in df.columns:
            out = out.withColumn(column, F.lit(value))
    return out.select([F.col(c).cast(t).alias(c) for c, t in s.columns])
