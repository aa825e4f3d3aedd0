"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.llm.linear import fit_logistic, sigmoid
from castlake.llm.worker_memory import one_by_one

SIZES = (4, 5, 6)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def char_ngrams(texts: list[str], bits: int, sizes: tuple[int, ...] = SIZES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, (text number, feature) at every character of the lower-cased texts.

    Each text is put between two spaces, so that n-grams see where words begin and end.
    """
    padded = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    codes = np.where((codes >= 9) & (codes <= 13), np.uint64(32), codes)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(p) for p in padded])
    key = np.zeros(len(codes), np.uint64)
    for i in range(max(sizes)):
        if i >= len(codes):
            return
        key = key[: len(codes) - i] * _STEP + codes[i:]
        if i + 1 in sizes:
            inside = owner[i:] == owner[: len(owner) - i]
            mixed = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(i)
            yield owner[: len(key)][inside], (mixed >> np.uint64(64 - bits)).astype(np.int64)[inside]


def slices(texts: pd.Series, chars: int = 500_000) -> Iterator[tuple[int, list[str]]]:
    """A few texts at a time, whole, with the number of the first; null counts as empty."""
    at, size, part = 0, 0, []
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= chars:
            yield at, part
            at, size, part = at + len(part), 0, []
    if part:
        yield at, part


@dataclass(frozen=True)
class ToxicityModel:
    """One weight for each hashed n-gram, already scaled by its log-count ratio; most are 0."""

    weights: np.ndarray
    bias: float

    @property
    def bits(self) -> int:
        return len(self.weights).bit_length() - 1

    def score(self, texts: pd.Series) -> pd.Series:
        """Probability of the toxic class; each distinct n-gram of a text counts once."""
        total = np.full(len(texts), self.bias)
        used = self.weights != 0
        for first, part in slices(texts):
            found = []
            for owner, feature in char_ngrams(part, self.bits):
                hit = used[feature]
                found.append(owner[hit].astype(np.int64) << self.bits | feature[hit])
            if found:
                keys = np.unique(np.concatenate(found))
                sums = np.bincount(keys >> self.bits, self.weights[keys & (len(self.weights) - 1)], minlength=len(part))
                total[first : first + len(part)] += sums
        return pd.Series(sigmoid(total))


def _present(texts: pd.Series, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, feature) once for each n-gram that a text holds, a few texts at a time."""
    for first, part in slices(texts):
        found = [owner.astype(np.int64) << bits | feature for owner, feature in char_ngrams(part, bits)]
        if found:
            keys = np.unique(np.concatenate(found))
            yield (keys >> bits) + first, keys & ((1 << bits) - 1)


def learn(texts: pd.Series, labels: np.ndarray, bits: int, penalty: float) -> ToxicityModel:
    """Fit a model to texts with labels 1 and 0."""
    size = 1 << bits
    toxic, clean = np.zeros(size), np.zeros(size)
    for owner, feature in _present(texts, bits):
        toxic += np.bincount(feature, labels[owner], minlength=size)
        clean += np.bincount(feature, 1 - labels[owner], minlength=size)
    n_toxic, n_clean = labels.sum(), len(labels) - labels.sum()
    ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))
    expected = (toxic + clean) * n_toxic / max(1, len(labels))
    surprise = np.abs(toxic - expected) / np.sqrt(expected + 1)
    kept = surprise > 3
    columns = np.cumsum(kept) - 1
    entries = [(owner[kept[feature]], feature[kept[feature]]) for owner, feature in _present(texts, bits)]
    owner, feature = (np.concatenate(x) for x in zip(*entries)) if entries else (np.zeros(0, np.int64),) * 2
    weights, bias = fit_logistic(ratio[feature], columns[feature], owner, labels, int(kept.sum()), penalty)
    scaled = np.zeros(size, np.float32)
    scaled[kept] = weights * ratio[kept]
    return ToxicityModel(scaled, float(bias))


def fit(labelled: DataFrame, max_rows: int = 4000, bits: int = 20, penalty: float = 1e-3) -> ToxicityModel:
    """Learn from rows (text, label), label 1 for toxic and 0 for not.

    At most `max_rows` rows are used, picked by a hash of the text, whole; rows
    with a null label are left out. One task learns from them, and only its
    weights reach the driver. Presence of an n-gram is scaled by the log
    ratio of its smoothed frequency in the two classes, and only n-grams that
    are clearly more frequent in one class keep a weight. Without labelled
    rows every text scores 0.5.
    """
    picked = labelled.where(F.col("label").isNotNull()).select(F.coalesce("text", F.lit("")).alias("text"), "label")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            rows = pd.concat(parts, ignore_index=True)
            model = learn(rows["text"], rows["label"].to_numpy(np.int64), bits, penalty)
            yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    sample = picked.orderBy(F.xxhash64("text"), "text", "label").limit(max_rows)
    learnt = sample.coalesce(1).mapInPandas(run, "weights binary, bias double").first()
    if learnt is None:
        return ToxicityModel(np.zeros(1 << bits, np.float32), 0.0)
    return ToxicityModel(np.frombuffer(learnt.weights, np.float32), learnt.bias)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Column with the model's probability that a whole text is toxic; null counts as an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in one_by_one(batches):
            yield model.score(batch)

    return score(text)
