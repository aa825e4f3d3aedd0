import random
import re
import tracemalloc

import pytest

from castlake.llm.similar_documents import COUNTERS, frequency_levels, group_similar


def brute_force(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}
        sets[doc_id] = runs
    leader = {i: i for i in sets}

    def find(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                leader[y] = x
    return sorted((i, len(sets[i]), find(i)) for i in sets)


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    common = " ".join(rng.choices(vocabulary, k=60))
    rows, texts = [], []
    for _ in range(50):
        texts.append(" ".join(rng.choices(vocabulary, k=rng.choice([3, 6, 20, 60, 200]))))
    for t in list(texts):
        for edits in (0, 1, 1, 2, 3, 5):
            words = t.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words[: len(words) - rng.randrange(2)]))
    texts += [common + " " + " ".join(rng.choices(vocabulary, k=15)) for _ in range(30)]
    texts += [None, "", "  \n", "a b", "A  b", "a\tB", "one", "é É", "x y z a b c", "X y\nz a b c"]
    rng.shuffle(texts)
    for i, t in enumerate(texts):
        rows.append((3 * i + 1, t))
    return rows


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (2, 60), (1, 30)])
def test_same_groups_as_comparing_all_pairs(spark, size, percent):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, runs string, n int").repartition(5)
    assert sorted(tuple(r) for r in group_similar(docs, size, percent).collect()) == brute_force(rows, size, percent)


def test_null_and_repeated_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (4, "a b c")], schema)
    got = sorted(map(tuple, group_similar(docs).collect()), key=str)
    assert got == [(4, 1, 4), (5, 1, 4), (5, 1, 4), (None, 1, None)]
    assert group_similar(spark.createDataFrame([], schema)).count() == 0


def test_a_low_share_links_sets_that_are_two_size_bands_apart(spark):
    long = [f"w{i}" for i in range(16)]
    docs = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(long[:7])), (3, " ".join(long[:6]))], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in group_similar(docs, size=1, percent=43).collect()}
    assert got == {1: 1, 2: 1, 3: 1}
    got = {r.doc_id: r.component_id for r in group_similar(docs.where("doc_id < 3"), size=1, percent=44).collect()}
    assert got == {1: 1, 2: 2}


def test_the_driver_holds_little_more_than_a_byte_per_counter(spark):
    docs = spark.createDataFrame([(i, f"common words {i % 3} and {i}") for i in range(200)], "doc_id long, text string")
    tracemalloc.start()
    try:
        levels = frequency_levels(docs, 2)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(levels) == COUNTERS and levels.max() > levels.min()
    assert peak < 4 * COUNTERS
