"""Date cutoffs used by the age-based queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | dt.datetime | str | None


def as_of_date(as_of: DateLike) -> Column:
    """``as_of`` as a date column; ``None`` means today's date in the session."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(str(as_of)).cast("date")


def months_before(as_of: DateLike, months: int) -> Column:
    """Midnight that starts the day ``months`` calendar months before ``as_of``.

    Month arithmetic clamps to the end of a shorter month (31 August minus six
    months is 29 February in a leap year). The expression is constant, so
    Catalyst folds it and the comparison reaches the Parquet scan as a
    pushed filter.
    """
    return F.add_months(as_of_date(as_of), -months).cast("timestamp_ntz")
