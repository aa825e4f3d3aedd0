"""Seeded random draws as Spark column expressions.

Every draw is a hash of ``(seed, tag, row key...)``: the same seed and key
give the same value on any cluster layout and after any task retry, unlike
``rand()``, whose stream depends on partitioning. Different tags give
independent draws for the same row. Spark's built-in 64-bit xxHash keeps the
work inside generated JVM code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_63 = float(2**63)
_POSITIVE = 0x7FFFFFFFFFFFFFFF


def h(seed: int, tag: str, *keys) -> Column:
    """A non-negative 63-bit hash of the seed, a tag and the row's key columns."""
    cols = [k if isinstance(k, Column) else F.col(k) for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols).bitwiseAND(F.lit(_POSITIVE))


def uniform(seed: int, tag: str, *keys) -> Column:
    """A double uniform in [0, 1)."""
    return h(seed, tag, *keys).cast("double") / F.lit(TWO_63)


def int_between(seed: int, tag: str, lo, hi, *keys) -> Column:
    """A whole number uniform in [lo, hi], both ends included (lo, hi may be columns)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(int(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(int(hi))
    return lo_c + F.pmod(h(seed, tag, *keys), hi_c - lo_c + F.lit(1))


def rounded_uniform(seed: int, tag: str, top: int, *keys) -> Column:
    """round(u * top) for u uniform in [0, 1): 0..top, the two end values half as likely."""
    return F.round(uniform(seed, tag, *keys) * F.lit(float(top))).cast("int")


def coin(seed: int, tag: str, *keys) -> Column:
    """True or false with probability one half each."""
    return uniform(seed, tag, *keys) < F.lit(0.5)


def choice(seed: int, tag: str, values: list[str] | tuple[str, ...], *keys) -> Column:
    """One of ``values``, each equally likely."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(h(seed, tag, *keys), F.lit(len(values))) + 1).cast("int"))


def as_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return value


def timestamp_this_year(seed: int, tag: str, as_of, *keys) -> Column:
    """A time uniform from 1 January 00:00 of ``as_of``'s year up to ``as_of``, to the microsecond."""
    end = as_timestamp(as_of)
    start = dt.datetime(end.year, 1, 1)
    span_us = (end - start) // dt.timedelta(microseconds=1)
    offset = F.pmod(h(seed, tag, *keys), F.lit(span_us + 1))
    return F.timestamp_add("MICROSECOND", offset, ts_literal(start))


def ts_literal(value) -> Column:
    """A zone-free timestamp literal; built from text so the session time zone never shifts it."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def capitalised(text: Column) -> Column:
    """First character upper case, the rest unchanged."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 30))


def words(seed: int, tag: str, vocabulary: tuple[str, ...], n_words: Column | int, *keys) -> Column:
    """``n_words`` words drawn independently from ``vocabulary``, joined by spaces."""
    vocab = F.array(*[F.lit(w) for w in vocabulary])
    n = n_words if isinstance(n_words, Column) else F.lit(int(n_words))
    key_cols = [k if isinstance(k, Column) else F.col(k) for k in keys]
    picked = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.element_at(
            vocab,
            (F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(tag), *key_cols, i), F.lit(len(vocabulary))) + 1).cast(
                "int"
            ),
        ),
    )
    return F.array_join(picked, " ")


def sentence(seed: int, tag: str, vocabulary: tuple[str, ...], lo: int, hi: int, *keys) -> Column:
    """A capitalised sentence of lo..hi words ending in a full stop."""
    n = int_between(seed, tag + ":len", lo, hi, *keys).cast("int")
    return F.concat(capitalised(words(seed, tag, vocabulary, n, *keys)), F.lit("."))
