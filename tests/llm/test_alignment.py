"""Alignment of two tokenizers: equal to a plain comparison of byte ranges, however long documents are cut."""

import hashlib
import itertools
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from castlake.llm.alignment import Aligner, align_documents
from castlake.llm.tokenizing import default_tokenizer

PATHS = default_tokenizer(), default_tokenizer("piece_bpe_32k.model")
TEXTS = [
    "Plain words, twice: plain words.", "", None, " ", " leading", "trailing ", "two  spaces   three", "tab\tand\nline \n next",
    "</s> <|endoftext|> ▁ <0x41>", "naïve 　 你好。\U0001f600 end", "Donaudampfschifffahrt " * 30, "y" * 300, "a   b", "Plain",
]


def brute_force(texts):
    """The same from the byte ranges of both libraries' tokens of whole texts."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    size_a = {i: len(t) for t, i in a.get_vocab().items()}
    documents = []
    for text in texts:
        full = (" " + text).encode() if text else b""
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        pieces = [b.id_to_piece(i) for i in ids_b]
        sizes = [1 if b.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in zip(ids_b, pieces)]
        plain = b"".join(bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces))
        if plain != full:
            ids_a, ids_b, sizes = [], [], []
        ends_a = list(itertools.accumulate(size_a[i] for i in ids_a))
        ends_b = list(itertools.accumulate(sizes))
        begins_a, begins_b = [0, *ends_a], [0, *ends_b]
        links = [
            (x, y) for i, x in enumerate(ids_a) for j, y in enumerate(ids_b) if begins_a[i] < ends_b[j] and begins_b[j] < ends_a[i]
        ]
        groups, both = [], sorted(set(ends_a) & set(ends_b))
        for low, high in zip([0, *both], both):
            sides = [[str(x) for x, e in zip(ids, ends) if low < e <= high] for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))]
            groups.append("|".join(map(",".join, sides)))
        documents.append((ids_a, ids_b, groups, links))
    count = Counter(pair for *_, links in documents for pair in set(links))
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    return [
        (len(x), len(y), len(groups), len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for x, y, groups, links in documents
    ]


@pytest.mark.parametrize("long_bytes,part_bytes,fan_in", [(1 << 20, 1 << 18, 16), (20, 7, 2), (0, 3, 3)])
def test_documents_equal_a_plain_comparison(spark, long_bytes, part_bytes, fan_in):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 1), (None, "Plain words", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3)
    got = align_documents(docs, *PATHS, long_bytes, part_bytes, fan_in).collect()
    expected = brute_force([t for _, t, _ in rows])
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, *e)) for (i, *_), e in zip(rows, expected))


def test_joining_fragments_in_any_grouping_gives_the_same(spark):
    worker = Aligner(*PATHS)
    data = " one two,  three\n four 你好 五 六 seven".encode()
    whole = worker.groups(data)
    for size in (1, 4, 9, 100):
        parts = [worker.fragment(data[i : i + size]) for i in range(0, len(data), size)]
        left, right = parts[0], parts[-1]
        for p in parts[1:]:
            left = worker.join(left, p)
        for p in parts[-2::-1]:
            right = worker.join(p, right)
        for joined in (left, right):
            got = worker.close(joined)
            assert (got.text, got.n_a, got.n_b, got.pairs.tolist(), got.times.tolist()) == (
                whole.text, whole.n_a, whole.n_b, whole.pairs.tolist(), whole.times.tolist()
            )


def test_no_documents_and_no_tokens(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert align_documents(empty, *PATHS).count() == 0
    nothing = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {tuple(r) for r in align_documents(nothing, *PATHS).collect()} == {(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)}
    assert Aligner(*PATHS).align(pa.array([], pa.binary())).cuts.tolist() == [0]
