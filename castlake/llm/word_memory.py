"""Working out something for each distinct word of many texts once, and putting texts together from it."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# After a space, bytes that surely begin something other than white space. Bytes that
# begin a white-space character outside ASCII are left out, with their other characters.
_STARTS = np.ones(256, bool)
_STARTS[:33] = _STARTS[127] = False
_STARTS[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def word_starts(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text are a single space with a word behind it; tokens of no usual tokenizer cross such a place."""
    found = np.zeros(len(data), bool)
    space = data == 32
    found[1:-1] = space[1:-1] & ~space[:-2] & _STARTS[data[2:]]
    return found


def split_words(texts: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Cut texts (string or binary, without nulls) where words start.

    Returns the number of every word, the distinct words by that number, each
    with the space before it, and where each text's words begin, with a last
    entry for the end. Put together, a text's words are the text.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, raw = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    starts = word_starts(data) if len(data) > 2 else np.zeros(len(data), bool)
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    cuts = np.flatnonzero(starts)
    ends = np.append(cuts, len(data))
    words = pa.Array.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), _as_bytes(coded.dictionary), np.searchsorted(cuts, offsets)


def _as_bytes(words: pa.Array) -> list[bytes]:
    """The values of an array that is not a slice; faster than one Arrow value after another."""
    _, offsets, raw = words.buffers()
    raw, at = (raw or b"") and raw.to_pybytes(), np.frombuffer(offsets, np.int64)[: len(words) + 1].tolist()
    return [raw[a:b] for a, b in zip(at, at[1:])]


def gather(values: list[bytes], dtype: str, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """values[which[0]], values[which[1]], ... in one array of `dtype`, and where each begins, with a last entry for the end."""
    pool = np.frombuffer(b"".join(values), dtype)
    return gather_runs(pool, np.fromiter(map(len, values), np.int64, len(values)) // pool.itemsize, which)


def gather_runs(pool: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for values that lie in `pool` one after another and are `sizes` long."""
    begins = np.cumsum(sizes) - sizes
    lengths = sizes[which]
    at = np.concatenate([[0], np.cumsum(lengths)])
    return pool[np.repeat(begins[which] - at[:-1], lengths) + np.arange(at[-1])], at


class WordMemory:
    """Remembers what `learn` makes of words; once that takes about `max_bytes`, later words are learned anew each time."""

    def __init__(self, learn: Callable[[list[bytes]], list], max_bytes: int = 64 << 20):
        self.learn, self.max_bytes = learn, max_bytes
        self.known: dict[bytes, object] = {}
        self.size = 0

    def look_up(self, words: list[bytes]) -> list:
        known = self.known
        new = [w for w in words if w not in known]
        if not new:
            return [known[w] for w in words]
        learned = dict(zip(new, self.learn(new)))
        values = [known[w] if w in known else learned[w] for w in words]
        if self.size < self.max_bytes:
            known.update(learned)
            self.size += sum(map(sys.getsizeof, new)) + sum(map(_size, learned.values())) + 100 * len(new)
        return values


def _size(value: object) -> int:
    return sys.getsizeof(value) + (sum(map(sys.getsizeof, value)) if isinstance(value, tuple) else 0)


def in_slices(texts: pa.Array, size: int = 2_000_000) -> Iterator[tuple[int, pa.Array]]:
    """A few whole texts at a time, about `size` bytes of them, with the number of the first; null counts as empty."""
    texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, before + size, "right")))
        yield at, texts.slice(at, end - at)
        at = end
