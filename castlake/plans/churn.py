"""How likely Active subscriptions are to end soon, learned from the log of their status changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.functions.dates import DateLike, as_of_date
from castlake.plans.timelines import active_periods

#: Ages in days at which another rate of ending begins. The older a subscription, the slower its rate changes.
AGES = (0, 7, 14, 28, 56, 112, 224)


def _days(start: str, end: Column) -> Column:
    """Days between two times, with their fraction."""
    return ((end - F.col(start)).cast("interval second").cast("decimal(18, 6)") / 86400).cast("double")


def _shared(start: Column, end: Column, ages: tuple[float, float]) -> Column:
    """How much of start..end lies within `ages`."""
    return F.greatest(F.lit(0.0), F.least(end, F.lit(ages[1])) - F.greatest(start, F.lit(ages[0])))


def churn_risk(changes: DataFrame, as_of: DateLike, days: int) -> DataFrame:
    """(subscription_id, churn_probability) of each subscription that is Active when the day `as_of` begins.

    The probability is that another status is logged within `days` from then.
    Only earlier changes are read. For each range of AGES, the periods that
    ended in the last `days` are divided by the time that subscriptions of that
    age were Active in those days; a subscription's risk adds up the rates of
    the ages that lie ahead of it. Each rate counts one end more, at the overall
    rate, so rare ages stay close to the average. Repeated changes count once,
    and those without a time not at all.
    """
    now = as_of_date(as_of).cast("timestamp_ntz")
    ranges = [(float(a), float(b)) for a, b in zip(AGES, (*AGES[1:], "inf"))]
    periods = active_periods(changes.where(F.col("changed_at") < now)).select(
        "subscription_id", F.col("active_until").isNotNull().alias("ended"),
        _days("active_from", F.coalesce("active_until", now)).alias("age"),
        F.greatest(_days("active_from", now) - days, F.lit(0.0)).alias("age_before"),
    ).checkpoint()
    age, before = F.col("age"), F.col("age_before")
    # one row with two numbers for each range of ages
    seen = periods.where(age > before).agg(
        F.array(*[F.coalesce(F.sum(_shared(before, age, r)), F.lit(0.0)) for r in ranges]).alias("time"),
        F.array(*[F.count_if(F.col("ended") & (age >= r[0]) & (age < r[1])) for r in ranges]).alias("ends"),
    ).first()
    overall = (sum(seen.ends) + 0.5) / (sum(seen.time) + days)
    rates = [(ends + 1) / (time + 1 / overall) for ends, time in zip(seen.ends, seen.time)]
    expected = sum((F.lit(rate) * _shared(age, age + days, r) for rate, r in zip(rates, ranges)), F.lit(0.0))
    return periods.where("not ended").select("subscription_id", (1 - F.exp(-expected)).alias("churn_probability"))
