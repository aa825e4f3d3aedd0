"""Ranked search equals scoring every document for every item by the formula."""

import math
import random
import re
from collections import Counter

import pytest

from castlake.llm import ranked_search
from castlake.llm.words import WINDOW, hash_words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    held = {i: Counter(terms(t)) for i, t in docs}
    sizes = {i: sum(c.values()) for i, c in held.items() if c}
    n, total = len(sizes), sum(sizes.values())
    df = Counter(t for c in held.values() for t in c)
    out = set()
    for item, text in items:
        found = []
        for doc, c in held.items():
            if doc in sizes:
                m = 100 - 25 + (25 * sizes[doc] * n) // total
                score = sum(
                    math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text)
                )
                if score > 0:
                    found.append((-score, doc))
        out |= {(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(found)[:k])}
    return out


@pytest.mark.parametrize("places,max_items", [(1024, 1000), (4, 3)])
def test_ranks_and_scores_equal_brute_force(spark, monkeypatch, places, max_items):
    monkeypatch.setattr(ranked_search, "PLACES", places)
    rng = random.Random(places)
    vocabulary = [f"w{i}" for i in range(80)] + ["ÉTÉ", "été", "Été", "你好", "snake_case", "it's"]

    def text(n):
        return " ".join(rng.choice(vocabulary[: rng.choice([5, 86])]) for _ in range(n))

    docs = [(i, text(rng.choice([1, 3, 30, 200]))) for i in range(400)]
    docs += [(1000 + i, docs[0][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "--- !"), (2003, "W1 " * 9000)]
    items = [(i, text(rng.choice([1, 8, 25]))) for i in range(10)] + [(50, docs[0][1]), (51, None), (52, "nowhere"), (53, "w1 w1 W1 w2")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    wanted = spark.createDataFrame(items + items[:2], "item_id long, text string")
    got = ranked_search.rank_documents(table, wanted, 7, max_items).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force(docs, items, 7)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).isEmpty()
    assert ranked_search.rank_documents(docs, items.limit(0)).isEmpty()


def test_hashes_do_not_depend_on_where_a_long_text_is_cut():
    words = ["alpha", "b" * (WINDOW + 5), "gamma"]
    long = " ".join([*["filler words"] * (WINDOW // 8), *words])
    hashes, cuts = hash_words([long, *words])
    assert hashes[cuts[1] - 3 : cuts[1]].tolist() == hashes[cuts[1] :].tolist()
    assert cuts.tolist()[1:] == [2 * (WINDOW // 8) + 3 + i for i in range(4)]
