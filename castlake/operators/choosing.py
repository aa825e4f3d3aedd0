"""Choosing rows one after another, where a chosen row rules out those that share a value with it."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.sources.storage import ensure_checkpoint_dir

SCHEMA = "rank long, broken string"


def _one_by_one(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide rows (rank, rule, value) that arrive in the order of their rank."""
    taken: set[tuple[str, str]] = set()
    done = []
    rank, claims = None, []

    def decide() -> None:
        broken = next((rule for rule, value in claims if (rule, value) in taken), None)
        if broken is None:
            taken.update(claims)
        done.append((rank, broken))

    for frame in frames:
        for r, rule, value in zip(frame["rank"], frame["rule"], frame["value"]):
            if r != rank and claims:
                decide()
                claims = []
            rank = r
            claims.append((rule, value))
    if claims:
        decide()
    yield pd.DataFrame(done, columns=["rank", "broken"]).astype({"rank": "int64", "broken": "object"})


def choose_in_order(claims: DataFrame, few: int = 100_000) -> DataFrame:
    """(rank, broken) for every row that `claims` (rank, rule, value) speaks of.

    A row claims one value for each rule. Rows are taken by ascending rank: one
    is chosen when no earlier chosen row has the same value for the same rule,
    and then `broken` is null. Otherwise `broken` names a rule for which one
    has. A row that is not chosen rules out nobody.

    Every round chooses all rows that are first among the undecided for each of
    their values, and decides those that share a value with them. A value held
    by a third of all rows is settled in one round. Once at most `few` claims
    are open, one task goes through them in order, so that long chains of rows
    that hinge on each other do not need a round for each.
    """
    ensure_checkpoint_dir(claims.sparkSession)
    decided = []
    open_claims = claims.select("rank", "rule", "value").checkpoint()
    while open_claims.limit(few + 1).count() > few:
        firsts = open_claims.groupBy("rule", "value").agg(F.min("rank").alias("first"))
        led = open_claims.join(firsts, ["rule", "value"]).checkpoint()
        chosen = led.groupBy("rank").agg(F.every(F.col("rank") == F.col("first")).alias("all")).where("all").select("rank")
        beaten = led.where("rank != first").join(chosen.withColumnRenamed("rank", "first"), "first", "left_semi")
        round_ = (
            beaten.groupBy("rank").agg(F.min("rule").alias("broken"))
            .unionByName(chosen.select("rank", F.lit(None).cast("string").alias("broken")))
            .checkpoint()
        )
        decided.append(round_)
        open_claims = open_claims.join(round_, "rank", "left_anti").checkpoint()
    rest = open_claims.repartition(1).sortWithinPartitions("rank", "rule").mapInPandas(_one_by_one, SCHEMA)
    for part in decided:
        rest = rest.unionByName(part)
    return rest
