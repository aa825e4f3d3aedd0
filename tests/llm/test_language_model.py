import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from castlake.llm.language_model import ORDER, build_levels, byte_grams, log10_probability, score_documents

TEXTS = ["the cat sat on the mat", "The  cat\nran", None, "", "a dog sat", "the dog ran on", "zebra ünknown the", "the cat sat on the mat"]


def direct(text, contexts):
    """Codes a text one byte at a time with dictionaries of counts."""
    data, total = bytes(ORDER) + b" ".join((text or "").encode().lower().split()) + b"\0", 0.0
    for i in range(ORDER, len(data)):
        excluded = set()
        for order in range(ORDER, -1, -1):
            seen = {b: n for b, n in contexts.get(data[i - order : i], {}).items() if b not in excluded}
            if data[i] in seen:
                total += math.log10((seen[data[i]] - 0.5) / sum(seen.values()))
                break
            if seen:
                total += math.log10(len(seen) / (2 * sum(seen.values())))
            excluded |= seen.keys()
        else:
            total -= math.log10(256 - len(excluded))
    return total


def test_scores_are_those_of_a_plain_trie(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)]
    held_out = {1, 5, 6}
    contexts, tokens = {}, Counter()
    for i, text, _ in rows:
        if i not in held_out:
            data = bytes(ORDER) + b" ".join((text or "").encode().lower().split()) + b"\0"
            for at in range(ORDER, len(data)):
                for order in range(ORDER + 1):
                    contexts.setdefault(data[at - order : at], Counter())[data[at]] += 1
            tokens.update([*re.findall(r"\S+", (text or "").lower()), None])
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int")
    got = {r.doc_id: r for r in score_documents(docs, F.col("doc_id").isin(held_out), blocks=3).collect()}
    assert sorted(got) == list(range(len(TEXTS)))
    n, v = sum(tokens.values()), len(tokens)
    for i, text, _ in rows:
        words = [*re.findall(r"\S+", (text or "").lower()), None]
        assert (got[i].held_out, got[i].n_tokens, got[i].train_tokens) == (i in held_out, len(words), n)
        assert got[i].n_known == sum(tokens[w] > 0 for w in words)
        assert math.isclose(got[i].base_score, sum(math.log10((tokens[w] + 1) / (n + v + 1)) for w in words))
        assert math.isclose(got[i].score, direct(text, contexts), rel_tol=1e-6)


def test_probabilities_of_all_bytes_add_up_to_one():
    grams, _ = byte_grams(["abracadabra", "abba"])
    levels = build_levels(grams, np.ones(len(grams), np.int64), ORDER, 0, [])
    for context in (b"\0\0\0\0\0", b"racad", b"xxabr", b"zzzzz"):
        every = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert math.isclose((10 ** log10_probability(every, levels)).sum(), 1.0)


def test_nothing_to_learn_from_and_no_rows(spark):
    schema = "doc_id long, text string"
    only = score_documents(spark.createDataFrame([(1, "ab c")], schema), F.lit(True)).first()
    assert (only.n_tokens, only.n_known, only.train_tokens, only.base_score) == (3, 0, 0, 0.0)
    assert math.isclose(only.score, -5 * math.log10(256), rel_tol=1e-6)
    assert score_documents(spark.createDataFrame([], schema), F.lit(False)).count() == 0
