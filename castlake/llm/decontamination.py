"""Finds passages of benchmark items in documents, also when some words differ.

A random walk over the words of a text (the CGK embedding) turns few word edits
into few differing places. Places of the walk are sampled as hash keys, for the
items and for item-sized windows of the documents; each repetition walks and
samples anew, until edited copies of the items would be found as often as asked
for. Around each window that shares a key with an item, the stretch with the
least edit distance to the item is the passage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.llm.words import PUNCTUATION, SPACES, hash_words, in_slices, mix
from castlake.llm.worker_memory import one_by_one

MATCH_TYPE = "array<struct<item_id:long,start_word:int,n_words:int,edits:int>>"


def closest_stretches(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each row, the stretch of `texts` that the fewest word edits turn into the row of `items`.

    Gives edits, inserted or deleted words among them, start and end. Of equally
    close stretches, the one with the fewest insertions and deletions counts,
    then the first.
    """
    edit, shift = 1 << 42, 1 << 21  # edits, shifts and start in one number, which adds up and compares as a whole
    at = np.arange(texts.shape[1] + 1)
    skipped = at * (edit + shift)
    cost = np.repeat(at[None], len(texts), axis=0)
    for word in items.T:
        step = cost + (edit + shift)
        np.minimum(step[:, 1:], cost[:, :-1] + (texts != word[:, None]) * edit, out=step[:, 1:])
        cost = np.minimum.accumulate(step - skipped, axis=1) + skipped
    end = cost.argmin(axis=1)
    least = cost[np.arange(len(cost)), end]
    return least // edit, least % edit // shift, least % shift, end


def caseless_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without punctuation and case, in any alphabet, and where each text's words begin."""
    return hash_words([(t or "").casefold() for t in texts], SPACES + PUNCTUATION)


@dataclass(frozen=True)
class Walks:
    """Some repetitions at once: the places of each walk that make up its key, and the seeds of their random steps."""

    places: np.ndarray  # repetition x place
    seeds: np.ndarray

    def keys(self, words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """The key of each repetition and window of `length` words; past its end a window reads a blank."""
        seeds = self.seeds[:, None]
        at, key = np.zeros((len(seeds), len(starts)), np.int64), np.repeat(seeds, len(starts), axis=1)
        for place in range(self.places.shape[1]):
            inside = at < length
            word = np.where(inside, words[np.minimum(starts + at, len(words) - 1)], np.uint64(0))
            sampled = self.places[:, place]
            key[sampled] = mix(key[sampled] + word[sampled])
            at += (mix(word ^ (seeds + np.uint64(place))) & np.uint64(1)).astype(np.int64) & inside
        return key


class Index:
    """The benchmark items by length, with the hash keys of enough repetitions to reach the target recall."""

    def __init__(self, items: list[tuple[int, str]], share: float, recall: float):
        self.share = share
        self.by_length: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)
        for item_id, text in items:
            words, _ = caseless_words([text])
            if len(words):
                self.by_length[len(words)].append((item_id, words))
        self.vocabulary = np.unique(np.concatenate([w for v in self.by_length.values() for _, w in v] or [np.zeros(0, np.uint64)]))
        self.member: dict[int, list[tuple[np.ndarray, int]]] = {}
        all_items = [np.unique(w) for v in self.by_length.values() for _, w in v]
        seen = np.bincount(np.searchsorted(self.vocabulary, np.concatenate(all_items or [self.vocabulary])), minlength=1)
        frequent = np.append(seen > max(1, len(all_items) // 50), False)
        self.walks: dict[int, list[tuple[Walks, np.ndarray]]] = {}
        for length, entries in self.by_length.items():
            known = np.zeros(len(self.vocabulary) + 1, bool)
            known[np.searchsorted(self.vocabulary, np.concatenate([w for _, w in entries]))] = True
            rare = known & ~frequent
            fewest = min(int(rare[np.searchsorted(self.vocabulary, w)].sum()) for _, w in entries)
            self.member[length] = [(known, length - self.edits(length)), (rare, fewest - self.edits(length))]
            self.walks[length] = self._repeat(length, entries, recall)

    def _repeat(self, length: int, entries: list[tuple[int, np.ndarray]], recall: float) -> list:
        """Add repetitions until `recall` of simulated copies with as many edits as are allowed share a key.

        This holds for copies with insertions, deletions or replacements only as well as for mixed ones.
        """
        rng = np.random.default_rng(length)
        copies, origin = [], rng.integers(0, len(entries), 800)
        for number, o in enumerate(origin):
            words = entries[o][1].tolist()
            for _ in range(self.edits(length)):
                kind, place = number % 4 if number % 4 < 3 else rng.integers(0, 3), int(rng.integers(0, len(words))) if words else 0
                new = [int(rng.integers(1, 2**62))]
                words[place : place + (kind != 0)] = [] if kind == 1 else new
            copies.append(np.array((words + rng.integers(1, 2**62, length).tolist())[:length], np.uint64))
        flat, starts = np.concatenate(copies), np.arange(len(copies)) * length
        items, item_starts = np.concatenate([w for _, w in entries]), np.arange(len(entries)) * length
        walks, found, last = [], np.zeros(len(copies), bool), max(2, 3 * length // 2)
        while found.reshape(-1, 4).mean(axis=0).min() < recall:
            places = np.zeros((8, last), bool)
            for repetition in places:
                repetition[rng.choice(last, size=2, replace=False)] = True
            walk = Walks(places, rng.integers(1, 2**62, len(places), dtype=np.uint64))
            keys = walk.keys(items, item_starts, length)
            found |= (walk.keys(flat, starts, length) == keys[:, origin]).any(axis=0)
            walks.append((walk, keys))
        return walks

    def edits(self, length: int) -> int:
        return int(self.share * length)

    def _windows(self, texts: list[str | None], first: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(length, text number, start, words) of all windows that an item may be close to.

        All but the allowed number of such a window's words come from items
        of its length, and so do its rarer words. A window may reach past the
        end of its text by as many words as may be missing there. Its words come
        with as many on either side as may be added; blanks stand outside the text.
        """
        words, cuts = caseless_words(texts)
        words = np.append(words, np.zeros(self.edits(max(self.by_length)), np.uint64))
        place = np.searchsorted(self.vocabulary, words)
        place[self.vocabulary[np.minimum(place, len(self.vocabulary) - 1)] != words] = len(self.vocabulary)
        for length, members in self.member.items():
            if length > len(words):
                continue
            close = np.ones(len(words) - length + 1, bool)
            for member, least in members:
                known = np.concatenate([[0], np.cumsum(member[place], dtype=np.int32)])
                close &= known[length:] - known[:-length] >= least
            starts, edits = np.flatnonzero(close[: cuts[-1]]), self.edits(length)
            text = np.searchsorted(cuts, starts, side="right") - 1
            starts, text = (x[starts + length <= cuts[text + 1] + edits] for x in (starts, text))
            if len(starts):
                around = starts[:, None] + np.arange(-edits, length + edits)
                inside = (around >= cuts[text][:, None]) & (around < cuts[text + 1][:, None])
                yield length, text + first, starts - cuts[text], np.where(inside, words[np.where(inside, around, 0)], np.uint64(0))

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text, its closest passage to each item within the allowed edits."""
        out: list[list[dict]] = [[] for _ in texts]
        if not len(self.vocabulary):
            return out
        waiting = defaultdict(list)
        for first, part in in_slices(texts):
            for length, *window in self._windows(part, first):
                waiting[length].append(window)
        best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        for length, windows in waiting.items():
            text, start, words = (np.concatenate(x) for x in zip(*windows))
            entries, limit, pairs = self.by_length[length], self.edits(length), set()
            width = words.shape[1]
            for block in range(0, len(text), 20_000):
                part = words[block : block + 20_000]
                for walk, item_keys in self.walks[length]:
                    for keys, known in zip(walk.keys(part.ravel(), np.arange(len(part)) * width + limit, length), item_keys):
                        for i in np.flatnonzero(np.isin(keys, known)).tolist():
                            pairs.update((block + i, item) for item in np.flatnonzero(known == keys[i]).tolist())
            candidates, items = np.array(sorted(pairs), np.int64).reshape(-1, 2), np.array([w for _, w in entries])
            rows = max(1, 500_000 // width)
            for window, item in (candidates[i : i + rows].T for i in range(0, len(candidates), rows)):
                edits, shifts, begin, end = closest_stretches(items[item], words[window])
                for i in np.flatnonzero(edits <= limit).tolist():
                    w = window[i]
                    left = words[w].nonzero()[0]  # a blank in place of a missing word is no part of the passage
                    a, b = max(int(begin[i]), int(left[0])), min(int(end[i]), int(left[-1]) + 1)
                    spot, found = (int(text[w]), entries[item[i]][0]), (int(edits[i]), int(shifts[i]), int(start[w]) + a - limit, b - a)
                    best[spot] = min(best.get(spot, found), found)
        for (text_at, item_id), (edits, _, at, n_words) in sorted(best.items()):
            out[text_at].append({"item_id": item_id, "start_word": at, "n_words": n_words, "edits": edits})
        return out


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, share: float = 0.2, recall: float = 0.99, block: int = 5000) -> DataFrame:
    """Add `passages` to every document: the benchmark items it holds, with place, length in words and edits.

    A passage is a stretch of words that becomes the item when at most `share`
    of the item's number of words are inserted, deleted or replaced (words are
    compared without case and punctuation). Whole texts are searched. Items are looked up `block` at a
    time, each block in a column of its own, so a task never holds more than
    one block's index per column whatever the size of the benchmark. Null or
    empty texts and items match nothing; repeated items are reported once per
    id. A column that is already named passages is replaced.
    """
    rows = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text")
    found: Column = F.array().cast(MATCH_TYPE)
    part: list[tuple[int, str]] = []
    columns = []
    for row in rows.orderBy("item_id", "text").toLocalIterator():
        part.append((row.item_id, row.text))
        if len(part) == block:
            columns.append(_search(Index(part, share, recall)))
            part = []
    if part:
        columns.append(_search(Index(part, share, recall)))
    for column in columns:
        found = F.concat(found, column)
    return docs.drop("passages").withColumn("passages", found)


def _search(index: Index) -> Column:
    @F.pandas_udf(MATCH_TYPE)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in one_by_one(batches):
            yield pd.Series(index.search(batch.tolist()), dtype=object)

    return search(F.col("text"))
