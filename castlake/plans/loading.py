"""Loading the rows that keep every rule, and setting the others aside with a reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.operators.choosing import choose_in_order
from castlake.operators.ids import assign_ids
from castlake.operators.integrity import BROADCAST_KEYS, row_key, row_rules
from castlake.operators.merge import nulls_last
from castlake.schema import TableSpec, spec
from castlake.sources import storage
from castlake.sources.tables import scan_table, table_path, write_table

#: Tables in the order in which their rows are taken: a table comes after all that it refers to.
LOAD_ORDER = ("users", "games", "channels", "chats", "streams", "messages", "subscriptions", "stream_games")
_COPIES = 10_000


def _sent(keys: DataFrame) -> DataFrame:
    """`keys`, to be broadcast if a count proves them few."""
    return F.broadcast(keys) if keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS else keys


def _with_reason(rows: DataFrame, s: TableSpec, loaded: str) -> DataFrame:
    """Add `reason`: a rule that the row breaks by itself or by naming a parent that was not loaded, or null."""
    broken = [F.when(broken, F.lit(rule)) for rule, broken in row_rules(s)]
    missing = []
    for column, (parent, parent_column) in s.references.items():
        parents = scan_table(rows.sparkSession, loaded, parent).select(F.col(parent_column).alias(column))
        named = rows.select(column).where(F.col(column).isNotNull()).distinct()
        absent = named.join(parents, column, "left_anti").withColumn(f"__no_{column}", F.lit(f"foreign_key.{column}"))
        missing.append((column, _sent(absent.checkpoint())))
        broken.append(F.col(f"__no_{column}"))
    for column, absent in missing:
        rows = rows.join(absent, column, "left")
    return rows.select(*s.column_names, F.coalesce(*broken, F.lit(None).cast("string")).alias("reason"))


def _contested(valid: DataFrame, s: TableSpec) -> DataFrame:
    """Keys of rows that share their key or a unique value with another row."""
    key = list(s.key)
    several = F.count(F.lit(1)).alias("n")
    found = valid.groupBy(*key).agg(several).where("n > 1").select(*key)
    for column in s.unique:
        values = valid.where(F.col(column).isNotNull()).groupBy(column).agg(several).where("n > 1").select(column)
        found = found.unionByName(valid.select(*{*key, column}).join(values, column, "left_semi").select(*key))
    return found.distinct().checkpoint()


def _choose(disputed: DataFrame, s: TableSpec) -> DataFrame:
    """Each distinct row once, with `copies`, how often it is there, and `broken`, null for the chosen rows."""
    others = [c for c in s.column_names if c not in s.key]
    order = [o for c in others for o in nulls_last(c)]
    distinct = disputed.groupBy(*s.column_names).agg(F.count(F.lit(1)).alias("copies"))
    if not s.unique:
        # rows only compete for their key, so the first row of each key is chosen
        place = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
        firsts = distinct.groupBy(*s.key).agg(F.min(place).alias("first"))
        return distinct.join(firsts, list(s.key)).select(
            *s.column_names, "copies", F.when(~place.eqNullSafe(F.col("first")), F.lit("primary_key")).alias("broken")
        )
    ranked = assign_ids(distinct, [*s.key, *order], "rank").checkpoint()
    values = [("primary_key", row_key(s))] + [(f"unique.{c}", F.col(c).cast("string")) for c in s.unique]
    claims = ranked.select(
        "rank", F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), v.alias("value")) for rule, v in values]))
    )
    return ranked.join(choose_in_order(claims.where("value is not null")), "rank")


def _repeated(rows: DataFrame, times: str) -> DataFrame:
    """Every row `times` times; in two steps, so that no list of places grows with the copies of one row."""
    blocks = rows.where(f"{times} > 0").withColumn("__block", F.expr(f"explode(sequence(0, ({times} - 1) div {_COPIES}))"))
    places = f"explode(sequence(1, least({_COPIES}, {times} - __block * {_COPIES})))"
    return blocks.withColumn("__place", F.expr(places)).drop("__block", "__place")


def _load_table(spark: SparkSession, source: str, staging: str, s: TableSpec) -> None:
    judged = _with_reason(scan_table(spark, source, s.name), s, staging)
    valid = judged.where("reason is null").drop("reason")
    keys = _sent(_contested(valid, s))
    chosen = _choose(valid.join(keys, list(s.key), "left_semi"), s).checkpoint()
    clean = valid.join(keys, list(s.key), "left_anti")
    write_table(clean.unionByName(chosen.where("broken is null").select(*s.column_names)), staging, s.name)
    # one copy of a chosen row is loaded; the others repeat its key
    refused = chosen.withColumns(
        {"times": F.when(F.col("broken").isNull(), F.col("copies") - 1).otherwise(F.col("copies")),
         "reason": F.coalesce("broken", F.lit("primary_key"))}
    )
    refused = _repeated(refused, "times").select(*s.column_names, "reason")
    judged.where("reason is not null").unionByName(refused).write.parquet(table_path(f"{staging}/quarantine", s.name))


def load_valid_rows(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load every row that keeps all rules together with the rows loaded before it; quarantine the rest.

    Tables are taken in LOAD_ORDER and their rows by ascending key, rows with
    one key by their other columns, nulls last. So a repeated row is loaded once, a
    quarantined row rules out no later one, and rows that name a quarantined
    parent are quarantined too. Values stay as they are.

    The eight loaded tables are published at `target` and the quarantined rows,
    with a `reason`, under `<target>/quarantine`, all in one rename. Returns
    (table_name, row_key, n_rows, reason) per key with quarantined rows.

    Only keys are shuffled to find the rows that share a value with another;
    just those rows, usually few, are ordered and decided one after another.
    """
    storage.ensure_checkpoint_dir(spark)
    staging = storage.fresh_dir(target.rstrip("/") + ".staging", "run")
    for name in LOAD_ORDER:
        _load_table(spark, source, staging, spec(name))
    storage.publish(spark, staging, target)
    parts = []
    for name in LOAD_ORDER:
        rows = spark.read.parquet(table_path(f"{target.rstrip('/')}/quarantine", name))
        parts.append(rows.select(F.lit(name).alias("table_name"), row_key(spec(name)).alias("row_key"), "reason"))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "row_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("reason").alias("reason")
    )
