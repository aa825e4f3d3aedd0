"""Fast exact tokenization of many texts with a saved tokenizer."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from castlake.llm.word_memory import WordMemory, gather, in_slices, split_words


#: What a byte-level tokenizer takes as one word.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Turns texts into token ids, packed as little-endian unsigned 32-bit integers.

    A byte-level tokenizer starts a new piece at every space with a word behind
    it, so the ids of a text are the ids of its words put together. Each
    distinct word is encoded once and remembered, in a memory of about
    `memory_bytes`. Tokenizers of other kinds encode each text whole, and so are
    texts that hold the string of a special token, which becomes that token.
    """

    def __init__(self, path: str, memory_bytes: int = 16 << 20):
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens", [])
        self.by_word = (
            split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space")
            and split.get("use_regex", True)
            and not spec.get("normalizer")
            and all(t.get("special") for t in added)
        )
        self.special = [t["content"].encode() for t in added]
        self.memory = WordMemory(self.encode_words, memory_bytes)
        # a byte-level token stands for as many bytes as its vocabulary entry has characters
        vocab = spec["model"]["vocab"] | {t["content"]: t["id"] for t in added}
        self.widths = np.zeros(max(vocab.values()) + 1, np.int64)
        self.widths[list(vocab.values())] = [len(x) for x in vocab]
        self.ranks = _by_rank(vocab, spec) if self.by_word else None

    @functools.cached_property
    def tokenizer(self):
        """The library's own tokenizer, loaded when a text needs it."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word; strings of special tokens count as ordinary text.

        Most are encoded many at a time, as one text that is cut where each word's bytes end.
        """
        alone = {w for w in words if w[:1] != b" " or w[-1:].isspace() or len(w) > 1000}
        together = [w for w in words if w not in alone]
        found = dict(zip(alone, map(self._plain_ids, alone)))
        for i in range(0, len(together), 500):
            some = together[i : i + 500]
            ids = self._plain_ids(b"".join(some))
            ends = np.searchsorted(np.cumsum(self.widths[np.frombuffer(ids, "<u4")]), np.cumsum([len(w) for w in some])) + 1
            cuts = [0, *(4 * ends).tolist()]
            found.update((w, ids[a:b]) for w, a, b in zip(some, cuts, cuts[1:]))
        return [found[w] for w in words]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(e.ids, dtype="<u4").tobytes()
            for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _plain_ids(self, text: bytes) -> bytes:
        """Ids of a text without special tokens."""
        if self.ranks:
            return np.array(self.ranks.encode_ordinary(text.decode()), dtype="<u4").tobytes()
        return self._ids([text.decode()])[0]

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        texts = pa.array(texts, pa.string()) if isinstance(texts, list) else texts
        if not self.by_word:
            return self._ids(texts.to_pylist())
        which, words, begins = split_words(texts)
        special = self._holding_special(words)
        ids, at = gather(self.memory.look_up([b"" if i in special else w for i, w in enumerate(words)] if special else words), "<u4", which)
        packed, cuts = ids.tobytes(), (4 * at[begins]).tolist()
        out = [packed[a:b] for a, b in zip(cuts, cuts[1:])]
        if special:
            holds = np.unique(np.searchsorted(begins, np.flatnonzero(np.isin(which, list(special))), "right") - 1).tolist()
            for i, ids in zip(holds, self._ids([texts[i].as_py() for i in holds])):
                out[i] = ids
        return out

    def _holding_special(self, words: list[bytes]) -> set[int]:
        """Numbers of the words that hold the string of a special token."""
        everything = b"".join(words)
        if not any(s in everything for s in self.special):
            return set()
        return {i for i, w in enumerate(words) if any(s in w for s in self.special)}


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 itself, then the rest in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _by_rank(vocab: dict[str, int], spec: dict):
    """The same byte-level tokenizer in a form that encodes several times faster, or None where ids do not follow the merges."""
    import tiktoken

    value, special = byte_values(), {t["content"] for t in spec.get("added_tokens", [])}
    model = spec["model"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged) or merged[:1] != [256] or model.get("ignore_merges") or model.get("dropout"):
        return None
    ranks = {bytes(value[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this Python process, so tasks that follow each other share its remembered words."""
    return Encoder(path)


def encode_in_slices(encoder: Encoder, texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Yields (first row, packed ids of some rows), a few texts at a time to bound memory; null counts as empty."""
    for first, some in in_slices(texts):
        yield first, encoder.encode(some)
