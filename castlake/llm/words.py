"""64-bit hashes of the words of many texts at once."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

SPACES = b" \t\n\r\v\f"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_LOWER = bytes(range(256)).lower()
_RNG = np.random.default_rng(20_011)
_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: Bytes that are hashed at a time; a longer word is hashed whole.
WINDOW = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _count_up(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


@functools.lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _count_up(_BASE, WINDOW + 1), _count_up(_INVERSE, WINDOW + 1)


def _hash_window(data: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and begins of the words in a part of the data that cuts no word."""
    gap = np.concatenate([[True], between[data], [True]])
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])
    ends = np.flatnonzero(~gap[:-1] & gap[1:])
    n = len(data) + 1
    power, inverse = _usual_powers() if n <= WINDOW + 1 else (_count_up(_BASE, n), _count_up(_INVERSE, n))
    values = _VALUES[np.frombuffer(_LOWER, np.uint8)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * power[: len(data)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)), starts


def hash_words(texts: list[str | None], separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (with a last entry for the end).

    A word is a run of bytes other than `separators`; A-Z count as a-z. Null
    texts have no words.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    between = np.zeros(256, bool)
    between[list(separators)] = True
    hashes, starts, at = [], [], 0
    while at < len(data):
        # up to the last gap in the window, or to the first one behind it
        size = WINDOW
        while at + size < len(data) and not between[data[at + size - WINDOW : at + size]].any():
            size += WINDOW
        end = min(at + size, len(data))
        if end < len(data):
            end -= int(between[data[end - WINDOW : end]][::-1].argmax())
        found, begins = _hash_window(data[at:end], between)
        hashes.append(found)
        starts.append(begins + at)
        at = end
    hashes, starts = np.concatenate(hashes), np.concatenate(starts)
    begins = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])])
    return hashes, np.searchsorted(starts, begins)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `size` words.

    A text with fewer words has one run, all its words; one without words has none.
    """
    words, cuts = hash_words(texts)
    n = max(0, len(words) - size + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs = runs * _BASE + words[i : i + n]
    runs = mix(runs)
    out = []
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            short = np.uint64(b - a)
            for w in words[a:b]:
                short = mix(np.array([short]) * _BASE + w)[0]
            out.append(np.array([short], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def in_slices(texts: list[str | None], chars: int = 1_000_000) -> Iterator[tuple[int, list[str | None]]]:
    """A few whole texts at a time, with the number of the first, to bound memory."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= chars or i + 1 == len(texts):
            yield at, texts[at : i + 1]
            at, size = i + 1, 0
