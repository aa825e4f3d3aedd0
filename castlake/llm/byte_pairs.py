"""Byte-pair encoding that guesses tokens, verifies the guess, and merges only where it fails.

Taking the longest known token again and again is fast, and mostly gives what
merging pairs by their rank gives. It does exactly when every token of the
guess would also arise by itself and no two neighbours would have been merged
across their border. Both only depend on the tokens' own merges, so the
neighbours of very many words are tested at once.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.llm.tokenizing import BYTE_LEVEL_WORDS, byte_values
from castlake.llm.word_memory import WordMemory, gather, in_slices, split_words

NEVER = 1 << 40


class BytePairs:
    """Encodes and decodes texts with the vocabulary and merges of a saved byte-level tokenizer.

    Strings of added special tokens become those tokens; everything else is
    encoded word by word. The ids are those of the `tokenizers` library.
    """

    def __init__(self, path: str, memory_bytes: int = 64 << 20):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError(f"{path}: not a plain byte-level tokenizer")
        value = byte_values()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        entries = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.tokens = [b""] * (max([*entries.values(), *self.special.values()]) + 1)
        for token, i in entries.items():
            self.tokens[i] = bytes(value[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.single = [0] * 256
        for c, b in value.items():
            self.single[b] = entries[c]
        self.words = regex.compile(BYTE_LEVEL_WORDS)
        self.around_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._read_merges(spec["model"]["merges"], entries)
        self.memory = WordMemory(self._encode_words, memory_bytes)

    def _read_merges(self, merges: list, entries: dict[str, int]) -> None:
        """For every token, the two that it is merged from and the rank of that merge; and which tokens arise by themselves."""
        n = len(self.tokens)
        self.left, self.right, self.rank = np.full(n, -1), np.full(n, -1), np.full(n, -1)
        self.merges: dict[tuple[int, int], int] = {}
        self.made = []
        for rank, merge in enumerate(merges):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            a, b, whole = entries[a], entries[b], entries[a + b]
            self.merges[a, b] = rank
            self.made.append(whole)
            if self.rank[whole] < 0:
                self.left[whole], self.right[whole], self.rank[whole] = a, b, rank
        keys = np.array([a * n + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.array(list(self.merges.values()), np.int64)[order]
        merged = np.flatnonzero(self.rank >= 0)
        sound = np.ones(n, bool)
        sound[merged] = self.stay_apart(self.left[merged], self.right[merged], self.rank[merged])
        for token in merged[np.argsort(self.rank[merged])].tolist():
            sound[token] &= sound[self.left[token]] & sound[self.right[token]]
        # only these are guessed; the rest of the vocabulary never comes out of merging
        self.guessed = {self.tokens[i]: i for i in entries.values() if sound[i] and (self.rank[i] >= 0 or len(self.tokens[i]) == 1)}
        #: How long the longest token with the same first three bytes is.
        self.reach: dict[bytes, int] = {}
        for token in self.guessed:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 2))

    def _rank_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * len(self.tokens) + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether merging the bytes of tokens a and b keeps a border between them, at least up to rank `until`.

        Goes back through the merges of both tokens, the later one first, and so
        meets every two parts that once stood side by side at the border. They
        were merged if their own merge ranks before the ones that used them up;
        of equal merges the one further left comes first.
        """
        apart = np.ones(len(a), bool)
        which, a, b = np.arange(len(a)), np.asarray(a, np.int64), np.asarray(b, np.int64)
        a_used = np.broadcast_to(np.asarray(until, np.int64), a.shape)
        b_used = a_used
        while len(which):
            rank = self._rank_of(a, b)
            merged = (rank < a_used) & (rank <= b_used) & (rank < NEVER)
            apart[which[merged]] = False
            a_rank, b_rank = self.rank[a], self.rank[b]
            undo_a = a_rank > b_rank
            a, a_used = np.where(undo_a, self.right[a], a), np.where(undo_a, a_rank, a_used)
            b, b_used = np.where(undo_a, b, self.left[b]), np.where(undo_a, b_used, b_rank)
            more = ~merged & (np.maximum(a_rank, b_rank) >= 0)
            which, a, b, a_used, b_used = which[more], a[more], b[more], a_used[more], b_used[more]
        return apart

    def _guess(self, word: bytes) -> list[int]:
        """The longest token that the rest of the word begins with, again and again."""
        at, end, out, known, reach = 0, len(word), [], self.guessed.get, self.reach.get
        while at < end:
            stop = at + reach(word[at : at + 3], 2)
            while (token := known(word[at:stop])) is None:
                stop -= 1
            out.append(token)
            at = min(stop, end)
        return out

    def merge(self, word: bytes) -> list[int]:
        """Merge the word's pairs by rank, and from the left among equal ones."""
        if len(word) > 100:
            return self._merge_long(word)
        ids, rank_of, made = [self.single[b] for b in word], self.merges.get, self.made
        ranks = [rank_of(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) < NEVER:
            i = ranks.index(least)
            ids[i : i + 2] = [made[least]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), NEVER)
        return ids

    def _merge_long(self, word: bytes) -> list[int]:
        """The same with a queue of pairs, whose time hardly grows faster than the word."""
        ids = [self.single[b] for b in word]
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        queue = [(self.merges[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(queue)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue  # one of the two has been merged otherwise
            ids[i], ids[j], after[i] = self.made[rank], -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (pair := (ids[x], ids[y])) in self.merges:
                    heapq.heappush(queue, (self.merges[pair], x, *pair))
        return [i for i in ids if i >= 0]

    def _encode_words(self, texts: list[bytes]) -> list[bytes]:
        """Packed ids of each of many short texts."""
        parts = [self.words.findall(text.decode()) for text in texts]
        words = list({w for found in parts for w in found})
        raw = [w.encode() for w in words]
        guesses = list(map(self._guess, raw))
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter(itertools.chain.from_iterable(guesses), np.int64, int(sizes.sum()))
        word_of = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(word_of[1:] == word_of[:-1])
        pairs, which = np.unique(flat[inside] * len(self.tokens) + flat[inside + 1], return_inverse=True)
        apart = self.stay_apart(pairs // len(self.tokens), pairs % len(self.tokens))
        for i in np.unique(word_of[inside[~apart[which]]]).tolist():
            guesses[i] = self.merge(raw[i])
        packed = {w: array("I", ids).tobytes() for w, ids in zip(words, guesses)}
        return [b"".join([packed[w] for w in found]) for found in parts]

    def _with_special(self, text: str) -> bytes:
        """Ids of a text that holds special tokens; the parts between them are texts of their own."""
        out = []
        for part in self.around_special.split(text):
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            elif part:
                out.append(self.encode(pa.array([part]))[0].tobytes())
        return b"".join(out)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of every text (string, without nulls)."""
        which, words, begins = split_words(texts)
        ids, at = gather(self.memory.look_up(words), "<u4", which)
        cuts = at[begins].tolist()
        out = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        everything = b"".join(words)
        if any(s.encode() in everything for s in self.special):
            for i, text in enumerate(texts.to_pylist()):
                if self.around_special.search(text):
                    out[i] = np.frombuffer(self._with_special(text), "<u4")
        return out

    def decode(self, ids: np.ndarray, cuts: np.ndarray) -> list[str]:
        """The texts of ids[cuts[0]:cuts[1]], ids[cuts[1]:cuts[2]], ...; bytes that are no UTF-8 become U+FFFD."""
        data, at = gather(self.tokens, "u1", ids)
        data, at = data.tobytes(), at[cuts].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]


@functools.lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """The tokenizer of this Python process, with the words that it remembers."""
    return BytePairs(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) for every row of `docs` (doc_id, text): the token ids of its whole text.

    A null text counts as empty and has no ids. Repeated rows and ids are kept,
    other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(tokenizer)
        for batch in batches:
            for first, texts in in_slices(batch.column(1)):
                ids = coder.encode(texts)
                cuts = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                values = pa.array(np.concatenate(ids).view("<i4"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.ListArray.from_arrays(pa.array(cuts), values)], names=["doc_id", "ids"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Add `text`, decoded from `ids`, to rows (doc_id, ids); special tokens are written out and null ids count as none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(tokenizer)
        for batch in batches:
            ids = batch.column(1).fill_null([]) if batch.column(1).null_count else batch.column(1)
            texts = []
            for a in range(0, len(ids), 500):
                some = ids.slice(a, 500)
                cuts = some.offsets.to_numpy()
                texts += coder.decode(some.flatten().to_numpy(), cuts - cuts[0])
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")

