"""Ranked search for whole items among documents, by shared terms weighted by rarity.

A document's term scores fold into a short row of maxima, one per hashed place.
Looking up an item's terms there bounds the document's score from above, for
all items and many documents in one step. Documents are then scored exactly by
falling bound, until the bound drops below the worst of the best found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castlake.llm.words import hash_words, in_slices
from castlake.sources.storage import ensure_checkpoint_dir

#: Terms are runs of ASCII letters and digits and of all characters outside ASCII.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Places that a document's term scores fold into.
PLACES = 1024


@dataclass(frozen=True)
class Items:
    """The terms of some items: those of item i lie from cuts[i] to cuts[i + 1], as numbers into `terms`."""

    ids: list
    terms: np.ndarray
    cuts: np.ndarray
    which: np.ndarray
    times: np.ndarray

    @staticmethod
    def of(rows: list) -> Items:
        """From rows (item_id, terms, times), with packed terms and how often each occurs."""
        hashes = [np.frombuffer(r.terms, np.uint64) for r in rows]
        terms, which = np.unique(np.concatenate(hashes), return_inverse=True)
        times = np.concatenate([np.frombuffer(r.times, np.int64) for r in rows])
        return Items([r.item_id for r in rows], terms, np.concatenate([[0], np.cumsum([len(h) for h in hashes])]), which, times)


def _item_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms, times) of every distinct item that has terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, cuts = hash_words(batch.column(1).to_pylist(), SEPARATORS)
            found = [np.unique(words[a:b], return_counts=True) for a, b in zip(cuts, cuts[1:])]
            packed = [pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *packed], names=["item_id", "terms", "times"])

    rows = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    return rows.mapInArrow(run, "item_id long, terms binary, times binary").where(F.octet_length("terms") > 0).distinct()


def _in_blocks(terms: DataFrame, max_items: int, max_terms: int) -> Iterator[Items]:
    """The items a block at a time, so that neither the driver nor a task ever holds more than one block."""
    block, n = [], 0
    for row in terms.toLocalIterator():
        block.append(row)
        n += len(row.terms) // 8
        if len(block) == max_items or n >= max_terms:
            yield Items.of(block)
            block, n = [], 0
    if block:
        yield Items.of(block)


def _found_terms(texts: list[str | None], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(length of each text, and for each of `terms` in a text: the text, the term's number, how often), by text and term."""
    words, cuts = hash_words(texts, SEPARATORS)
    lengths = np.diff(cuts)
    maybe = np.zeros(1 << 16, bool)
    maybe[(terms & np.uint64(0xFFFF)).astype(np.int64)] = True
    some = np.flatnonzero(maybe[(words & np.uint64(0xFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(terms, words[some]), len(terms) - 1)
    hit = terms[at] == words[some]
    text_of = np.repeat(np.arange(len(texts)), lengths)[some[hit]]
    keys, times = np.unique(text_of * len(terms) + at[hit], return_counts=True)
    return lengths, keys // len(terms), keys % len(terms), times


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and how many documents hold each of `terms`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, holding = 0, 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, texts in in_slices(batch.column(0).to_pylist()):
                lengths, _, term, _ = _found_terms(texts, terms)
                n, total = n + int((lengths > 0).sum()), total + int(lengths.sum())
                holding += np.bincount(term, minlength=len(terms))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([[-2, -1], held])), pa.array(np.concatenate([[n, total], holding[held]]))], names=["term", "n"]
        )

    sums = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    holding = np.zeros(len(terms) + 2, np.int64)
    holding[sums["term"].to_numpy(np.int64) + 2] = sums["n"].to_numpy(np.int64)
    return int(holding[0]), int(holding[1]), holding[2:]


class _Best:
    """The k highest scores of one item so far, equal ones by ascending document."""

    def __init__(self, k: int):
        self.k, self.scores, self.docs = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A score below this cannot come in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        order = np.lexsort((docs, -scores))[: self.k]
        self.scores, self.docs = scores[order], docs[order]


def _search(docs: DataFrame, items: Items, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The k best documents of every item in each partition of `docs`."""
    place = (items.terms >> np.uint64(40)).astype(np.int64) % PLACES
    weight = weights[items.which] * items.times
    item_of = np.repeat(np.arange(len(items.ids)), np.diff(items.cuts))
    lookup = np.zeros((PLACES, len(items.ids)))
    np.add.at(lookup, (place[items.which], item_of), weight)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in items.ids]
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, texts in in_slices(batch.column(1).to_pylist()):
                lengths, doc, term, times = _found_terms(texts, items.terms)
                length = 75 + 25 * lengths * n_docs // n_terms
                score = 1_000_000_000 * times // (1000 * times + 12 * length[doc])
                highest = np.zeros((len(texts), PLACES))
                np.maximum.at(highest, (doc, place[term]), score)
                # whole numbers far below 2^53, so the sums are exact
                bounds = highest @ lookup
                keys = doc * len(items.terms) + term
                for i, found in enumerate(best):
                    _add_best(found, bounds[:, i], keys, score, items, weight, i, doc_ids[first:])
        rows = [(i, d, s) for i, b in zip(items.ids, best) for d, s in zip(b.docs.tolist(), b.scores.tolist())]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    return docs.mapInArrow(run, "item_id long, doc_id long, score long")


def _add_best(
    found: _Best, bounds: np.ndarray, keys: np.ndarray, score: np.ndarray, items: Items, weight: np.ndarray, i: int, doc_ids: np.ndarray
) -> None:
    """Score documents exactly by falling bound until none can come in among the best of item i."""
    some = np.flatnonzero(bounds >= found.least)
    some = some[np.argsort(-bounds[some], kind="stable")]
    mine = slice(items.cuts[i], items.cuts[i + 1])
    terms, weight = items.which[mine], weight[mine]
    at = 0
    while at < len(some) and bounds[some[at]] >= found.least:
        docs = some[at : at + found.k]
        wanted = docs[:, None] * len(items.terms) + terms
        where = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        exact = (np.where(keys[where] == wanted, score[where], 0) * weight).sum(axis=1)
        above = exact > 0
        found.add(exact[above], doc_ids[docs[above]])
        at += found.k


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, max_items: int = 1000, max_terms: int = 200_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents of `docs` (doc_id, text) that match each of `items` (item_id, text) best.

    With N documents that have terms, L terms in all of them and df documents
    that hold a term, the term weighs w = floor(1000 ln((2N + 2) / (2df + 1))).
    With n terms in a document and m = 75 + 25nN div L, a term that occurs tf
    times there scores (10^9 tf) div (1000 tf + 12m). A document's score is the
    sum of w times that over the item's terms, repeats included. Equal scores
    are ranked by ascending doc_id, and documents with score 0 are left out.

    Terms differ in more than the case of A to Z; they are compared by 64-bit
    hashes. Null texts have no terms. Repeated documents count and are ranked
    each by itself, repeated items once. Items are searched for in blocks of at most
    `max_items` items and about `max_terms` terms, and each block reads the documents twice.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _in_blocks(_item_terms(items), max_items, max_terms):
        n_docs, n_terms, holding = _statistics(docs, block.terms)
        if n_terms:
            weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
            found = found.unionByName(_search(docs, block, weights, n_docs, n_terms, k))
    order = [F.desc("score"), F.col("doc_id")]
    # first among some of the partitions, so that no task gets the best of all of them
    some = Window.partitionBy("item_id", F.pmod(F.hash("doc_id"), F.lit(32))).orderBy(*order)
    fewer = found.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
    ranked = fewer.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
