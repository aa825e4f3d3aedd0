"""Document quality from text evidence and shrunken site and section averages."""

from __future__ import annotations

import operator
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.llm.linear import fit_logistic, sigmoid
from castlake.llm.worker_memory import one_by_one
from castlake.sources.storage import ensure_checkpoint_dir

FEATURES = (
    "log_length", "symbol_share", "upper_share", "digit_share", "word_length", "line_share",
    "lone_symbol_share", "repeated_neighbours", "distinct_share", "compressed_share", "common_word_share",
)
_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
_UPPER, _DIGITS, _SPACES, _SENTENCE = bytes(range(65, 91)), bytes(range(48, 58)), b" \t\n\r\v\f", b".,;:'\"()-"


def measure(text: str) -> tuple[float, ...]:
    """The values of FEATURES for one whole text; an empty text measures 0 throughout."""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    raw, n = text.encode("utf-8", "surrogatepass"), len(words)
    size = len(raw)
    upper = size - len(raw.translate(None, _UPPER))
    digits = size - len(raw.translate(None, _DIGITS))
    symbols = len(raw.translate(None, _LETTERS + _DIGITS + _SPACES + _SENTENCE))
    return (
        np.log1p(n),
        symbols / size,
        upper / size,
        digits / size,
        min(size / n, 40.0) / 10,
        text.count("\n") / n,
        sum(len(w) == 1 and not w.isalnum() for w in words) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        len(set(words)) / n**0.9,
        len(zlib.compress(raw, 1)) / (size + 20),
        sum(len(w) <= 3 for w in words) / n,
    )


def _measure_all(texts: pd.Series) -> np.ndarray:
    return np.array([measure(t or "") for t in texts], np.float64).reshape(len(texts), len(FEATURES))


@dataclass(frozen=True)
class TextModel:
    """Logistic regression on standardised text measures and their squares."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pd.Series) -> pd.Series:
        return pd.Series(sigmoid(_expand((_measure_all(texts) - self.mean) / self.scale) @ self.weights + self.bias))


def _expand(z: np.ndarray) -> np.ndarray:
    z = np.clip(z, -4, 4)
    return np.hstack([z, z * z])


def fit(labelled: DataFrame, max_rows: int = 10_000) -> TextModel:
    """Learn from rows (text, label), label 1 for good quality and 0 for bad.

    At most `max_rows` rows are used, picked by a hash of the text; texts are
    measured whole on the executors, so only the measures reach the driver.
    Rows with a null label are left out. Without labelled rows every text
    scores 0.5.
    """
    rows = labelled.where(F.col("label").isNotNull()).select(F.coalesce("text", F.lit("")).alias("text"), "label")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in one_by_one(frames):
            yield pd.DataFrame({"pick": frame["pick"], "label": frame["label"], "x": list(_measure_all(frame["text"]))})

    measured = rows.select(F.xxhash64("text").alias("pick"), "text", F.col("label").cast("int").alias("label"))
    sample = measured.mapInPandas(run, "pick long, label int, x array<double>").orderBy("pick", "label").limit(max_rows)
    got = sample.toPandas()
    x = np.array(got["x"].tolist(), np.float64).reshape(len(got), len(FEATURES))
    mean = x.mean(axis=0) if len(x) else np.zeros(len(FEATURES))
    scale = (x.std(axis=0) if len(x) else np.zeros(len(FEATURES))) + 1e-6
    z = _expand((x - mean) / scale)
    rows_at, columns = np.repeat(np.arange(len(z)), z.shape[1]), np.tile(np.arange(z.shape[1]), len(z))
    weights, bias = fit_logistic(
        z.ravel(), columns, rows_at, got["label"].to_numpy(np.int64), 2 * len(FEATURES), 1e-4, steps=1500
    )
    return TextModel(mean, scale, weights, bias)


def text_quality(model: TextModel, text: Column) -> Column:
    """Column with the probability, from the text alone, that a document is of good quality."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in one_by_one(batches):
            yield model.score(batch)

    return score(text)


def _log_odds(p: Column) -> Column:
    return F.log(F.greatest(p, F.lit(1e-6)) / F.greatest(1 - p, F.lit(1e-6)))


def with_quality(docs: DataFrame, model: TextModel, host: Column, path: Column, broadcast_sites: int = 100_000) -> DataFrame:
    """Add text_quality, host_quality, path_quality and quality to every row of `docs`.

    Hierarchical empirical Bayes: a host's quality is the average of its
    documents' text evidence, shrunk toward the average of all documents; a
    path's is the average of its documents shrunk toward its host's. How
    strongly is read off the data: the prior counts as many documents as the
    ratio of the variation within hosts to that between them, so sparse hosts
    stay close to the global average. `quality` moves the text evidence by as
    much as the path's log-odds differ from the global ones. Hosts and paths
    that are null form one group each; rows are neither dropped nor merged,
    and columns that are already named like an added one are replaced. Up to
    `broadcast_sites` hosts and paths are sent to the documents; only where there
    are more are documents shuffled to them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = ("text_quality", "host_quality", "path_quality", "quality")
    base = docs.drop(*names).select("*", text_quality(model, F.col("text")).alias("text_quality"))
    keyed = base.withColumns({"__host": F.coalesce(host, F.lit("")), "__path": F.coalesce(path, F.lit(""))})
    p = F.col("text_quality")
    by_path = keyed.groupBy("__host", "__path").agg(
        F.count(F.lit(1)).alias("n"), F.sum(p).alias("s"), F.sum(p * p).alias("ss")
    ).checkpoint()
    by_host = by_path.groupBy("__host").agg(F.sum("n").alias("hn"), F.sum("s").alias("hs"), F.sum("ss").alias("hss"))
    total = by_host.agg(
        F.sum("hn").alias("n"), F.sum("hs").alias("s"), F.sum(F.col("hss") - F.col("hs") * F.col("hs") / F.col("hn")).alias("inside"),
        F.sum(F.col("hs") * F.col("hs") / F.col("hn")).alias("squares"), F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("hn") * F.col("hn")).alias("nn"),
    ).first()
    n, hosts = total.n or 0, total.hosts
    mean = (total.s + 1) / (n + 2) if n else 0.5
    within = total.inside / max(1, n - hosts) if n else 0.0
    spread = max(0.0, total.squares - total.s**2 / n - (hosts - 1) * within) if n else 0.0
    between = spread / max(1.0, n - total.nn / n) if n else 0.0
    strength = min(1e6, max(1.0, within / max(between, 1e-9)))
    host_quality = (F.col("hs") + F.lit(strength * mean)) / (F.col("hn") + F.lit(strength))
    sites = by_path.join(by_host.select("__host", host_quality.alias("host_quality")), "__host").select(
        "__host", "__path", "host_quality",
        ((F.col("s") + F.lit(strength) * F.col("host_quality")) / (F.col("n") + F.lit(strength))).alias("path_quality"),
    )
    sites = sites.checkpoint()
    if sites.count() <= broadcast_sites:
        sites = F.broadcast(sites)
    odds = _log_odds(p) + _log_odds(F.col("path_quality")) - F.lit(float(np.log(mean / (1 - mean))))
    return (
        keyed.join(sites, ["__host", "__path"])
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .select(*[F.col(f"`{c}`") for c in docs.columns if c not in names], *names)
    )
