"""Guessed and verified tokens are those of the tokenizers library, and decode to the same text."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from castlake.llm.byte_pairs import BytePairs, decode_documents, encode_documents
from castlake.llm.tokenizing import default_tokenizer

ODD = [
    "", " ", "   ", "a  b\n\n c\t", "it's we'LL 12345 don't", "x  <|endoftext|><|endoftext|> y <|endof", "<|endoftext|>",
    "naïve 　 你好。\U0001f600‍\U0001f4a9 end \u0085x", "aaaaaaa aaaaaaaaaaaaaaaaa " * 3, "ab" * 5000, "\x00\x7f�", "=" * 999,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def coder():
    return BytePairs(default_tokenizer(), memory_bytes=2_000)


def test_ids_equal_the_library(coder, library):
    rng = random.Random(2)
    letters = "etaoinshrdlu'  \n-é你"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(3_000)]
    got = coder.encode(pa.array(texts))
    assert [x.tolist() for x in got] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_only_pairs_that_merge_across_their_border_are_refused(coder, library):
    rng = random.Random(3)
    tokens = [t for t in coder.guessed.values() if coder.tokens[t].isalpha() and coder.tokens[t].isascii()]
    pairs = [(rng.choice(tokens), rng.choice(tokens)) for _ in range(5_000)]
    apart = coder.stay_apart(*zip(*pairs))
    for (a, b), ok in zip(pairs, apart):
        assert ok == (library.encode((coder.tokens[a] + coder.tokens[b]).decode()).ids == [a, b])


def test_both_ways_of_merging_agree(coder):
    rng = random.Random(4)
    for _ in range(300):
        word = bytes(rng.choice(b"etaoin ") for _ in range(rng.randrange(1, 60)))
        assert coder.merge(word) == coder._merge_long(word)


def test_documents_round_trip(spark, library):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(99, None, "y"), (None, "no id", "z"), (1, ODD[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    tokens = encode_documents(docs, default_tokenizer())
    got = decode_documents(tokens, default_tokenizer()).collect()
    expected = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows]
    expected = [(i, ids, library.decode(ids, skip_special_tokens=False)) for i, ids in expected]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert encode_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_bytes_that_are_no_text_decode_as_by_the_library(spark, coder, library):
    ids = [coder.single[b] for b in b"a\xe4\xbdz\xff\xf0\x9f\x98"] + [50256]
    tokens = spark.createDataFrame([(1, ids), (2, None)], "doc_id long, ids array<int>")
    got = {r.doc_id: r.text for r in decode_documents(tokens, default_tokenizer()).collect()}
    assert got == {1: library.decode(ids, skip_special_tokens=False), 2: ""}
