"""Churn forecasts, judged by what the log says later and on changes made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from castlake.plans import churn, reports
from castlake.schema import SUBSCRIPTION_CHANGES
from castlake.sources.tables import scan_table
from support import data_dir
from tables import d


def log_of(spark, rows):
    return spark.createDataFrame([(i + 1, s, at and d(at), status) for i, (s, at, status) in enumerate(rows)], SUBSCRIPTION_CHANGES.schema)


def scores(df):
    rows = df.collect()
    found = {r.subscription_id: r.churn_probability for r in rows}
    assert len(found) == len(rows)
    return found


def ended(spark, root, start, days):
    """(Active subscriptions at `start`, those with another status within `days`), by a plain loop over the log."""
    log = sorted({(r.changed_at, r.change_id, r.subscription_id, r.subscription_status)
                  for r in scan_table(spark, root, "subscription_changes").where("changed_at is not null").collect()}, key=lambda r: r[:3])
    status, left = {}, set()
    for at, _, subscription, new in log:
        if at < start:
            status[subscription] = new
        elif (at - start).total_seconds() < days * 86400 and new != "Active":
            left.add(subscription)
    active = {s for s, v in status.items() if v == "Active"}
    return active, active & left


@pytest.mark.parametrize("day, before", [("2025-07-31", "2025-07-01"), ("2025-09-30", "2025-08-31"), ("2025-11-15", "2025-10-16")])
def test_forecasts_beat_the_recent_average(spark, day, before):
    root = data_dir("sf0.01")
    risk = scores(reports.subscription_churn_risk(spark, root, day))
    active, left = ended(spark, root, d(day), 30)
    assert set(risk) == active
    earlier, earlier_left = ended(spark, root, d(before), 30)
    share = len(earlier_left) / len(earlier)

    def log_loss(of):
        return -sum(math.log(of(s) if s in left else 1 - of(s)) for s in active) / len(active)

    assert log_loss(risk.get) < log_loss(lambda s: share)
    gone, kept = (np.array([risk[s] for s in some]) for some in (left, active - left))
    above = (gone[:, None] > kept).mean() + (gone[:, None] == kept).mean() / 2
    assert above >= 0.55


def test_only_earlier_changes_count_and_each_once(spark):
    past = [
        (1, "2025-01-01", "Active"), (2, "2025-01-20", "Active"), (2, "2025-01-25", "Inactive"), (3, "2025-01-20", "Active"),
        (3, "2025-01-20", None), (4, None, "Active"), (5, "2025-01-30", "active"), (6, "2025-01-30 23:59:59.999999", "Active"),
    ]
    later = [(1, "2025-01-31", "Inactive"), (7, "2025-01-31", "Active"), (6, "2025-02-01", None)]
    alone = scores(churn.churn_risk(log_of(spark, past), "2025-01-31", 30))
    both = log_of(spark, past + later)
    assert scores(churn.churn_risk(both.unionByName(both), "2025-01-31", 30)) == alone
    assert set(alone) == {1, 6} and 0 < alone[1] < alone[6] < 1  # the one that ended was young


def test_risk_follows_the_rates_of_the_ages_ahead(spark):
    # 100 subscriptions of 1000 days, and 100 that ended on their second day
    old = [(i, "2022-05-07", "Active") for i in range(100)]
    young = [(100 + i, at, s) for i in range(100) for at, s in (("2025-01-10", "Active"), ("2025-01-12", "Inactive"))]
    risk = scores(churn.churn_risk(log_of(spark, old + young), "2025-01-31", 10))
    assert set(risk) == set(range(100)) and len(set(risk.values())) == 1
    overall = 0.5 / (1000 + 10)  # nothing ended in the last ten days
    assert risk[0] == pytest.approx(1 - math.exp(-10 / (1000 + 1 / overall)))


def test_an_empty_log_and_one_without_active_subscriptions(spark):
    log = log_of(spark, [(1, "2025-01-01", "Inactive"), (2, None, None)])
    for some in (log, log.where(F.lit(False))):
        assert churn.churn_risk(some, "2025-01-31", 30).isEmpty()
