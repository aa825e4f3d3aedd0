"""Which tokens of two tokenizers cover the same text, counted over a whole corpus.

Both tokenizers cut a text between its words, so each distinct word is
tokenized and aligned once. A byte range of a very long document need not begin
or end between words: it gives a fragment with an open head, closed groups and
an open tail. Two neighbouring fragments join into one by closing what lies
between them, in any grouping, so the ranges of one document are aligned on
many tasks and joined as a tree.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.llm.tokenizing import Encoder
from castlake.llm.word_memory import WordMemory, gather, gather_runs, in_slices, split_words
from castlake.sources.storage import ensure_checkpoint_dir

_NONE = np.zeros(0, np.int64)


@dataclass(frozen=True)
class Groups:
    """Aligned tokens of some text: how many, the groups in writing, and how often each pair of ids is linked."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    text: bytes = b""
    #: Linked pairs as a * 2^32 + b, ascending, and their numbers of links.
    pairs: np.ndarray = field(default_factory=lambda: _NONE)
    times: np.ndarray = field(default_factory=lambda: _NONE)
    #: Whether both tokenizers give back the text's own bytes.
    exact: bool = True

    def __add__(self, other: Groups) -> Groups:
        pairs, which = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        times = np.zeros(len(pairs), np.int64)
        np.add.at(times, which, np.concatenate([self.times, other.times]))
        return Groups(
            self.n_a + other.n_a, self.n_b + other.n_b, self.n_groups + other.n_groups, self.text + other.text,
            pairs, times, self.exact and other.exact,
        )


@dataclass(frozen=True)
class Aligned:
    """The same for many texts, with their pairs as numbers into `keys`."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    written: list[bytes]
    exact: np.ndarray
    keys: np.ndarray
    #: Each text's distinct pairs, ascending, from cuts[i] to cuts[i + 1].
    pairs: np.ndarray
    times: np.ndarray
    cuts: np.ndarray

    def groups(self, i: int) -> Groups:
        mine = slice(self.cuts[i], self.cuts[i + 1])
        return Groups(
            int(self.n_a[i]), int(self.n_b[i]), int(self.n_groups[i]), self.written[i],
            self.keys[self.pairs[mine]], self.times[mine], bool(self.exact[i]),
        )


@dataclass(frozen=True)
class Fragment:
    """A byte range of a text. Without `groups` no word begins inside it, and all of it is `head`."""

    head: bytes
    groups: Groups | None = None
    tail: bytes = b""


class Aligner:
    """Aligns a byte-level tokenizer (A) with a sentence-piece one (B) that marks spaces and falls back to bytes."""

    def __init__(self, path_a: str, path_b: str, memory_bytes: int = 96 << 20):
        import sentencepiece

        self.a = Encoder(path_a, memory_bytes=0)
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{path_b}: has pieces that cross the border of words")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.space = [self.b.piece_to_id("▁")]
        self.memory = WordMemory(self._learn, memory_bytes)

    def _learn(self, words: list[bytes]) -> list[tuple]:
        """(numbers of a tokens, b tokens and groups, written groups, packed links, exact) for each word with the space before it."""
        a = [np.frombuffer(ids, "<u4").tolist() for ids in self.a.encode_words(words)]
        b = self.b.encode([w[1:].decode() for w in words], num_threads=1)
        return [self._align(w, x, y if w != b" " else self.space) for w, x, y in zip(words, a, b)]

    def _align(self, word: bytes, a: list[int], b: list[int]) -> tuple:
        a_sizes, b_bytes = self.a.widths, self.b_bytes
        if word[:1] != b" " or b"".join([b_bytes[i] for i in b]) != word:
            return 0, 0, 0, b"", b"", False
        links, groups = [], []
        i = j = i0 = j0 = 0
        ahead = int(a_sizes[a[0]]) - len(b_bytes[b[0]])  # how far the end of a's token lies behind that of b's
        while True:
            links.append(a[i] << 32 | b[j])
            if ahead < 0:
                i += 1
                ahead += int(a_sizes[a[i]])
            elif ahead > 0:
                j += 1
                ahead -= len(b_bytes[b[j]])
            else:
                i, j = i + 1, j + 1
                groups.append(f"{','.join(map(str, a[i0:i]))}|{','.join(map(str, b[j0:j]))};")
                if i == len(a):
                    break
                i0, j0, ahead = i, j, int(a_sizes[a[i]]) - len(b_bytes[b[j]])
        return len(a), len(b), len(groups), "".join(groups).encode(), np.array(links, np.int64).tobytes(), True

    def align(self, texts: pa.Array) -> Aligned:
        """Align many texts, each of which begins with a space or is empty."""
        which, words, begins = split_words(texts)
        known = self.memory.look_up(words)
        n_a, n_b, n_groups, written, links, exact = zip(*known) if known else [()] * 6
        data, at = gather(list(written), "u1", which)
        data, ends = data.tobytes(), at[begins].tolist()
        keys, pool = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True)
        link, at = gather_runs(pool, np.array([len(x) // 8 for x in links], np.int64), which)
        text_of = np.repeat(np.arange(len(texts)), np.diff(at[begins]))
        pairs, times = np.unique(text_of * max(1, len(keys)) + link, return_counts=True)
        text_of, pairs = np.divmod(pairs, max(1, len(keys)))
        n_a, n_b, n_groups, odd = (
            np.diff(np.concatenate([[0], np.cumsum(np.array(n, np.int64)[which])])[begins])
            for n in (n_a, n_b, n_groups, [not x for x in exact])
        )
        return Aligned(
            n_a, n_b, n_groups, [data[a:b] for a, b in zip(ends, ends[1:])], odd == 0,
            keys, pairs, times, np.searchsorted(text_of, np.arange(len(texts) + 1)),
        )

    def groups(self, text: bytes) -> Groups:
        """Align one text that begins where a word does."""
        return self.align(pa.array([text], pa.binary())).groups(0) if text else Groups()

    def fragment(self, part: bytes) -> Fragment:
        """What can be said of a byte range without its neighbours."""
        order, words, _ = split_words(pa.array([part], pa.binary()))
        if len(order) < 2:
            return Fragment(part)
        head, tail = words[order[0]], words[order[-1]]
        return Fragment(head, self.groups(part[len(head) : len(part) - len(tail)]), tail)

    def join(self, x: Fragment, y: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges; joining is associative in what `close` makes of the result."""
        if x.groups is None:
            return Fragment(x.head + y.head, y.groups, y.tail)
        if y.groups is None:
            return Fragment(x.head, x.groups, x.tail + y.head)
        return Fragment(x.head, x.groups + self.groups(x.tail + y.head) + y.groups, y.tail)

    def close(self, x: Fragment) -> Groups:
        """The groups of a whole text from its fragment."""
        return self.groups(x.head) + (x.groups or Groups()) + self.groups(x.tail)


@functools.lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The aligner of this Python process, with the words that it remembers."""
    return Aligner(path_a, path_b)


BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, digests array<string>,"
    " cuts array<int>, pairs binary, times binary, keys array<long>, holding array<int>"
)
FRAGMENT_SCHEMA = (
    "row long, part int, doc_id long, head binary, tail binary, open boolean,"
    " n_a long, n_b long, n_groups long, text binary, pairs binary, times binary, exact boolean"
)


def _block(number: int, doc_ids: list, x: Aligned) -> dict:
    """A row for some aligned documents; those that are not exact have no tokens."""
    kept = np.repeat(x.exact, np.diff(x.cuts))
    sizes = np.where(x.exact, np.diff(x.cuts), 0)
    written = [w[:-1] if ok else b"" for w, ok in zip(x.written, x.exact)]
    pairs = x.pairs[kept]
    return {
        "block": number, "doc_ids": doc_ids,
        "n_a": np.where(x.exact, x.n_a, 0), "n_b": np.where(x.exact, x.n_b, 0), "n_groups": np.where(x.exact, x.n_groups, 0),
        "digests": [hashlib.sha256(w).hexdigest() if w else "" for w in written],
        "cuts": np.concatenate([[0], np.cumsum(sizes)]), "pairs": pairs.astype("<i4").tobytes(),
        "times": x.times[kept].astype("<i4").tobytes(), "keys": x.keys, "holding": np.bincount(pairs, minlength=len(x.keys)),
    }


def _blocks(rows: list[dict]) -> pa.RecordBatch:
    types = [pa.int64(), *[pa.list_(pa.int64())] * 4, pa.list_(pa.string()), pa.list_(pa.int32()), pa.binary(), pa.binary(),
             pa.list_(pa.int64()), pa.list_(pa.int32())]
    names = [c.split()[0] for c in BLOCK_SCHEMA.split(",")[:11]]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names=names)


def _merge(groups: list[Groups]) -> Aligned:
    """Put single alignments together."""
    keys, pairs = np.unique(np.concatenate([_NONE, *[g.pairs for g in groups]]), return_inverse=True)

    def column(name: str, kind: type) -> np.ndarray:
        return np.array([getattr(g, name) for g in groups], kind)

    return Aligned(
        column("n_a", np.int64), column("n_b", np.int64), column("n_groups", np.int64), [g.text for g in groups], column("exact", bool),
        keys, pairs, np.concatenate([_NONE, *[g.times for g in groups]]), np.concatenate([[0], np.cumsum([len(g.pairs) for g in groups])]),
    )


def _fragment_rows(rows: list[tuple]) -> pa.RecordBatch:
    """Rows (row, part, doc_id, Fragment) in the columns of FRAGMENT_SCHEMA."""
    out = []
    for row, part, doc_id, x in rows:
        g = x.groups or Groups()
        out.append((row, part, doc_id, x.head, x.tail, x.groups is None, g.n_a, g.n_b, g.n_groups, g.text, g.pairs.tobytes(), g.times.tobytes(), g.exact))
    types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.bool_(), *[pa.int64()] * 3, *[pa.binary()] * 3, pa.bool_()]
    names = [c.split()[0] for c in FRAGMENT_SCHEMA.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def _read_fragments(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, Fragment]]:
    for r in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
        pairs, times = np.frombuffer(r["pairs"], np.int64), np.frombuffer(r["times"], np.int64)
        groups = Groups(r["n_a"], r["n_b"], r["n_groups"], r["text"], pairs, times, r["exact"])
        yield r["row"], r["part"], r["doc_id"], Fragment(r["head"], None if r["open"] else groups, r["tail"])


def _align_short(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, number = aligner(*paths), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, texts in in_slices(batch.column(1), 4_000_000):
                yield _blocks([_block(number, ids[first : first + len(texts)], worker.align(texts))])
                number += 1

    return docs.mapInArrow(run, BLOCK_SCHEMA)


def _align_long(docs: DataFrame, paths: tuple[str, str], part_bytes: int, longest: int, fan_in: int) -> DataFrame:
    """Align byte ranges of very long texts on all tasks and join `fan_in` neighbours at a time."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = memoryview(text.as_buffer())
                for part, at in enumerate(range(0, len(data), part_bytes)):
                    columns = [[row], [part], [doc_id], [bytes(data[at : at + part_bytes])]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.binary()))],
                        names=["row", "part", "doc_id", "data"],
                    )
                row += 1

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = aligner(*paths)
        for batch in batches:
            for row, part, doc_id, data in zip(*[c.to_pylist() for c in batch.columns]):
                yield _fragment_rows([(row, part, doc_id, worker.fragment(data))])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, held = aligner(*paths), None
        for batch in batches:
            for row, part, doc_id, x in _read_fragments(batch):
                if held and held[:2] == (row, part // fan_in):
                    held = (*held[:3], worker.join(held[3], x))
                else:
                    if held:
                        yield _fragment_rows([held])
                    held = row, part // fan_in, doc_id, x
        if held:
            yield _fragment_rows([held])

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # numbered apart from the blocks of short texts
        worker, number = aligner(*paths), -1 - (TaskContext.get().partitionId() << 32)
        for batch in batches:
            for _, _, doc_id, x in _read_fragments(batch):
                yield _blocks([_block(number, [doc_id], _merge([worker.close(x)]))])
                number -= 1

    parts = docs.mapInArrow(cut, "row long, part int, doc_id long, data binary").repartition("row", "part").mapInArrow(describe, FRAGMENT_SCHEMA)
    n_parts = -(-longest // part_bytes)
    while n_parts > 1:
        together = parts.repartition("row", F.floor(F.col("part") / fan_in)).sortWithinPartitions("row", "part")
        parts, n_parts = together.mapInArrow(join, FRAGMENT_SCHEMA), -(-n_parts // fan_in)
    return parts.mapInArrow(close, BLOCK_SCHEMA)


def align_documents(
    docs: DataFrame, tokenizer_a: str, tokenizer_b: str, long_bytes: int = 1 << 20, part_bytes: int = 1 << 18, fan_in: int = 16
) -> DataFrame:
    """Align the tokens of two tokenizers on every text and weigh the links by the whole corpus.

    Each text, with a space before it, is tokenized by A (byte-level) and B
    (sentence pieces); strings of special tokens are ordinary text. Where tokens
    of both end they close a group, and tokens that overlap are linked. The count
    of an id pair is the number of rows of `docs` (doc_id, text) that link it.

    Returns per row: doc_id, n_a, n_b, n_groups, n_links, n_best (links whose
    count is the highest of their A id), count_sum (over links) and
    groups_sha256 of the groups written as a1,a2|b1;a3|b2. Texts that are null,
    empty, or not given back by both tokenizers have zeros and ''. Repeated rows count
    and are returned each time; other columns are not read.

    Texts of more than `long_bytes` are cut into ranges of `part_bytes`. Pairs are counted per block of
    documents before they are shuffled, and each block gets back only the counts of its own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    paths = tokenizer_a, tokenizer_b
    text = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise("").cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(text, F.lit(b"")).alias("text"))
    size = F.octet_length("text")
    longest = rows.agg(F.max(size)).first()[0] or 0
    blocks = _align_short(rows.where(size <= long_bytes), paths)
    if longest > long_bytes:
        blocks = blocks.unionByName(_align_long(rows.where(size > long_bytes), paths, part_bytes, longest, fan_in))
    blocks = blocks.checkpoint()

    held = blocks.select("block", F.posexplode(F.arrays_zip("keys", "holding")).alias("at", "k")).select("block", "at", "k.keys", "k.holding")
    counts = held.groupBy("keys").agg(F.sum("holding").alias("n")).withColumn("a", F.shiftright("keys", 32))
    best = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(best, "a").select("keys", "n", (F.col("n") == F.col("most")).alias("best"))
    told = held.join(counts, "keys").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "n", "best"))).alias("k"))
    told = told.select("block", F.col("k.n").alias("n"), F.col("k.best").alias("best"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                r = {name: batch.column(name)[i] for name in batch.schema.names}
                cuts = r["cuts"].values.to_numpy()
                pairs, times = (np.frombuffer(r[c].as_buffer(), "<i4") for c in ("pairs", "times"))
                counts = r["n"].values.to_numpy() if r["n"].is_valid else _NONE
                best = r["best"].values.to_numpy(zero_copy_only=False) if r["best"].is_valid else _NONE
                sums = [np.diff(np.concatenate([[0], np.cumsum(v, dtype=np.int64)])[cuts]) for v in (times, times * best[pairs], times * counts[pairs])]
                yield pa.RecordBatch.from_arrays(
                    [r["doc_ids"].values, r["n_a"].values, r["n_b"].values, r["n_groups"].values, *map(pa.array, sums), r["digests"].values],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
                )

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    needed = blocks.drop("keys", "holding")
    return needed.join(told, "block", "left").mapInArrow(weigh, schema)
