"""Log-probabilities of documents under a byte model: prediction by partial matching.

Text is coded byte by byte from the longest context that training has seen.
A byte that never followed it costs an escape to the next shorter context,
where the bytes that did follow the longer one are excluded.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.llm.words import hash_words, in_slices
from castlake.sources.storage import ensure_checkpoint_dir

ORDER = 5
#: Contexts up to this length are kept in one table for all: it has at most 256^3 entries.
SHARED_ORDER = 2
_END_TOKEN = np.uint64(1)
_LOW, _GRAM, _WORD, _TOTALS = range(4)
_COUNTS = "kind int, part int, block int, keys binary, counts binary"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _mask(n_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * n_bytes) - 1)


def byte_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the ORDER bytes before it, as one integer, and the number of bytes of each text.

    A-Z count as a-z, words are set apart by one space, and a zero byte ends
    each text; before its start stand zero bytes.
    """
    raw = [b" ".join((t or "").encode("utf-8", "surrogatepass").lower().split()) + b"\0" for t in texts]
    data = np.frombuffer(b"".join(bytes(ORDER) + r for r in raw), np.uint8)
    grams = np.zeros(len(data) - ORDER, np.uint64)
    for i in range(ORDER + 1):
        grams = grams << np.uint64(8) | data[i : len(data) - ORDER + i]
    sizes = np.array([len(r) for r in raw], np.int64)
    inside = np.ones(len(data), bool)
    starts = np.cumsum(sizes + ORDER) - sizes - ORDER
    inside[(starts[:, None] + np.arange(ORDER)).ravel()] = False
    return grams[inside[ORDER:]], sizes


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of the counts of each."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


@dataclass
class Level:
    """All contexts of one length: byte counts after each, their total and number, and what they exclude one level down."""

    keys: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    excluded: np.ndarray


def build_levels(keys: np.ndarray, counts: np.ndarray, top: int, bottom: int, below: list[Level]) -> list[Level]:
    """Levels `bottom` to `top` of the trie from the counts of its longest grams; `below` holds the shorter ones."""
    grams = {top: add_up(keys, counts)}
    for order in range(top - 1, bottom - 1, -1):
        longer, n = grams[order + 1]
        grams[order] = add_up(longer & _mask(order + 1), n)
    levels = list(below)
    for order in range(bottom, top + 1):
        keys, counts = grams[order]
        contexts = keys >> np.uint64(8)
        first = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])) if len(keys) else np.zeros(0, np.int64)
        sums = lambda x: np.add.reduceat(x, first) if len(x) else x
        excluded = np.zeros(len(first), np.int64)
        if order:
            parent = levels[order - 1]
            excluded = sums(parent.counts[np.searchsorted(parent.keys, keys & _mask(order))])
        levels.append(Level(keys, counts, contexts[first], sums(counts), sums(np.ones(len(keys), np.int64)), excluded))
    return levels


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(0, len(table) - 1))
    return at, (table[at] == keys if len(table) else np.zeros(len(keys), bool))


def log10_probability(grams: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Of the last byte of each gram after the bytes before it.

    A byte seen n times among T has (n - 1/2) / T, and an escape half the
    number of distinct bytes over T, both counted without excluded bytes.
    """
    out, rest = np.zeros(len(grams)), np.arange(len(grams))
    out_total, out_distinct = np.zeros(len(grams), np.int64), np.zeros(len(grams), np.int64)
    for order in range(len(levels) - 1, -1, -1):
        level, keys = levels[order], grams[rest] & _mask(order + 1)
        context, known = _find(level.contexts, keys >> np.uint64(8))
        place, hit = _find(level.keys, keys)
        if len(level.keys):
            total = level.total[context] - out_total[rest]
            distinct = level.distinct[context] - out_distinct[rest]
            out[rest[hit]] += np.log10((level.counts[place[hit]] - 0.5) / total[hit])
            escape = known & ~hit & (distinct > 0)
            out[rest[escape]] += np.log10(distinct[escape] / (2 * total[escape]))
            escape = known & ~hit
            out_total[rest] = np.where(escape, level.excluded[context], 0)
            out_distinct[rest] = np.where(escape, level.distinct[context], 0)
        rest = rest[~hit]
    out[rest] -= np.log10(256 - len(levels[0].keys))
    return out


def _pack(x: np.ndarray) -> bytes:
    return zlib.compress(x.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), kind)


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys by their steps, which are small and compress well."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], names=["kind", "part", "block", "keys", "counts"]
    )


def _part(kind: int, keys: np.ndarray, parts: int) -> np.ndarray:
    """Grams with the same last three bytes of context meet in one part."""
    if kind == _GRAM:
        keys = (keys >> np.uint64(8) & _mask(SHARED_ORDER + 1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)
    return (keys % np.uint64(parts)).astype(np.int64)


def _even_keys(docs: DataFrame, n: int) -> np.ndarray:
    """n integers that Spark's hash partitioning deals to n partitions, one each."""
    slot = F.pmod(F.hash(F.col("id").cast("int")), F.lit(n))
    keys = docs.sparkSession.range(40 * n + 200).groupBy(slot.alias("slot")).agg(F.min("id").alias("key")).collect()
    taken = {r.slot: r.key for r in keys}
    return np.array([taken.get(i, i) for i in range(n)], np.int64)


def score_documents(docs: DataFrame, held_out: Column, blocks: int | None = None) -> DataFrame:
    """Train on the documents that are not `held_out` and score all of them.

    Returns, for each row of `docs` (doc_id, text), held_out, n_tokens (words
    and one end), n_known (tokens seen in training), train_tokens, base_score
    and score. base_score is the log10 probability of the tokens, each by its
    own frequency with one added; score is the model's, of the same tokens
    spelled in bytes. Null texts count as empty and have only the end. Without
    training documents all bytes and tokens are equally likely.

    Documents are dealt to `blocks`, by default one per input partition. Every
    block counts the grams and words of all its texts; counts are added up by
    context, and each block gets back values for just the grams and words that
    it holds, so no task needs the whole model. The messages between blocks and
    parts number `blocks` squared; larger input partitions keep them few.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    parts = blocks or max(1, docs.rdd.getNumPartitions())
    even = _even_keys(docs, parts)
    number = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int") + 1
    dealt = docs.select(
        F.element_at(F.lit(even.tolist()), number).cast("int").alias("block"),
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(list)
        for batch in batches:
            block, train = batch.column(0).to_numpy(), ~batch.column(2).to_numpy(zero_copy_only=False)
            for first, texts in in_slices(batch.column(1).to_pylist(), 300_000):
                rows = slice(first, first + len(texts))
                grams, sizes = byte_grams(texts)
                words, cuts = hash_words(texts)
                for kind, keys, n in ((_GRAM, grams, sizes), (_WORD, words, np.diff(cuts))):
                    learn, home = np.repeat(train[rows], n), np.repeat(block[rows], n)
                    for b in np.unique(home):
                        here = home == b
                        seen, n_seen = np.unique(keys[here & learn], return_counts=True)
                        other = np.unique(keys[here & ~learn])
                        pieces = found[kind, b]
                        pieces += [(seen, n_seen), (other, np.zeros(len(other), np.int64))]
                        if sum(len(x) for x, _ in pieces[1:]) > max(500_000, len(pieces[0][0])):
                            pieces[:] = [add_up(*(np.concatenate(x) for x in zip(*pieces)))]
                for b in np.unique(block[rows]):
                    here = block[rows] == b
                    found[_WORD, b].append((np.array([_END_TOKEN]), np.array([(here & train[rows]).sum()])))
        rows = []
        for (kind, b), pieces in found.items():
            keys, counts = add_up(*(np.concatenate(x) for x in zip(*pieces)))
            if kind == _GRAM:
                low = add_up(keys[counts > 0] & _mask(SHARED_ORDER + 1), counts[counts > 0])
                rows.append((_LOW, int(b) % 16, int(b), _pack_keys(low[0]), _pack(low[1])))
            part = _part(kind, keys, parts)
            for p in np.unique(part).tolist():
                here = part == p
                rows.append((kind, int(even[p]), int(b), _pack_keys(keys[here]), _pack(counts[here])))
        yield _batch(rows)

    counted = dealt.repartition(parts, "block").select("block", "text", "held_out").mapInArrow(count, _COUNTS).checkpoint()

    def merge_low(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for keys, counts in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                total = add_up(*map(np.concatenate, zip(total, (_unpack_keys(keys), _unpack(counts, np.int64)))))
        yield _batch([(_LOW, 0, 0, _pack_keys(total[0]), _pack(total[1]))])

    # At most 16 tables of 256^3 counts, and some ten thousand counts for ordinary text.
    low = counted.where(F.col("kind") == _LOW).repartition(16, "part").mapInArrow(merge_low, _COUNTS).collect()
    keys = np.concatenate([_unpack_keys(r["keys"]) for r in low] or [np.zeros(0, np.uint64)])
    counts = np.concatenate([_unpack(r["counts"], np.int64) for r in low] or [np.zeros(0, np.int64)])
    shared = build_levels(keys, counts, SHARED_ORDER, 0, [])

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = defaultdict(list)
        for batch in batches:
            for kind, part, *row in zip(*(c.to_pylist() for c in batch.columns)):
                groups[kind, part].append(row)
        for (kind, part), rows in groups.items():
            keys = [_unpack_keys(k) for _, k, _ in rows]
            every, totals = add_up(np.concatenate(keys), np.concatenate([_unpack(c, np.int64) for _, _, c in rows]))
            values = totals
            if kind == _GRAM:
                seen = totals > 0
                levels = build_levels(every[seen], totals[seen], ORDER, SHARED_ORDER + 1, shared)
                values = log10_probability(every, levels).astype(np.float32)
            else:
                yield _batch([(_TOTALS, part, -1, b"", np.array([totals.sum(), (totals > 0).sum()]).tobytes())])
            yield _batch([(kind, part, b, _pack_keys(k), _pack(values[np.searchsorted(every, k)])) for (b, _, _), k in zip(rows, keys)])

    valued = counted.where(F.col("kind") != _LOW).repartition(parts, "part").mapInArrow(value, _COUNTS).checkpoint()
    n_tokens = n_distinct = 0
    for row in valued.where(F.col("kind") == _TOTALS).select("counts").toLocalIterator():
        tokens, distinct = np.frombuffer(row.counts, np.int64).tolist()
        n_tokens, n_distinct = n_tokens + tokens, n_distinct + distinct

    def score(block: pa.Table, model: pa.Table) -> pa.Table:
        tables = {}
        kinds = model.column("kind").to_numpy()
        for kind in (_GRAM, _WORD):
            here = model.filter(pa.array(kinds == kind))
            keys = np.concatenate([_unpack_keys(k) for k in here.column("keys").to_pylist()] or [np.zeros(0, np.uint64)])
            kept = np.float32 if kind == _GRAM else np.int64
            values = [_unpack(v, kept) for v in here.column("counts").to_pylist()]
            tables[kind] = pd.Index(keys), np.concatenate(values or [np.zeros(0)])
        lookup = lambda kind, keys: tables[kind][1][tables[kind][0].get_indexer(keys)]
        out = []
        end = lookup(_WORD, np.array([_END_TOKEN]))[0] if len(block) else 0.0
        unseen = np.log10(n_tokens + n_distinct + 1)
        for first, texts in in_slices(block.column("text").to_pylist(), 300_000):
            grams, sizes = byte_grams(texts)
            total = np.add.reduceat(lookup(_GRAM, grams).astype(np.float64), np.cumsum(sizes) - sizes)
            words, cuts = hash_words(texts)
            seen = lookup(_WORD, words)
            known = np.concatenate([[0], np.cumsum(seen > 0)])
            owner = np.repeat(np.arange(len(texts)), np.diff(cuts))
            base = np.bincount(owner, np.log10(seen + 1) - unseen, minlength=len(texts)) + np.log10(end + 1) - unseen
            n = np.diff(cuts)
            out.append((n + 1, np.diff(known[cuts]) + (end > 0), np.full(len(n), n_tokens), base, total))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0)] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.Table.from_arrays(
            [block.column("doc_id"), block.column("held_out"), *(pa.array(c, t) for c, t in zip(columns, types))],
            names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    by_block = dealt.repartition(parts, "block").groupBy("block")
    return by_block.cogroup(valued.where("block >= 0").repartition(parts, "block").groupBy("block")).applyInArrow(score, _SCORES)
