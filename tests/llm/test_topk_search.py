import math

import numpy as np

from castlake.llm.topk_search import Shard, quantize, top_k


def brute_force(vectors, queries, k):
    kept = {i: [math.floor(64 * float(x)) for x in v] for i, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in kept:
            scored = sorted((-sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items() if i != q)
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def run(spark, vectors, k, **blocks):
    table = spark.createDataFrame(vectors, "key long, vector array<float>").repartition(3)
    rows = quantize(table, "key", "vector")
    return sorted(tuple(r) for r in top_k(rows.where("id % 5 = 0"), rows, k, **blocks).collect())


def test_same_as_comparing_all_pairs_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    values = np.float32(rng.normal(size=(300, 12)) * np.linspace(2, 0.05, 12)).tolist()
    values[7] = values[3] = values[10]
    vectors = list(enumerate(values)) + [(400, None), (405, [None] * 12), (410, [math.nan] * 12), (415, [math.inf] * 12), (420, [0.0] * 12)]
    expected = brute_force(vectors, [i for i, _ in vectors if i % 5 == 0], 20)
    assert run(spark, vectors, 20) == expected
    assert run(spark, vectors, 20, query_block=7, shard_rows=16) == expected


def test_fewer_rows_than_asked_for(spark):
    vectors = [(0, [1.0, 2.0]), (1, [1.0]), (5, [0.5, -0.5])]
    assert run(spark, vectors, 20) == [(0, 1, 1, 4096), (0, 2, 5, -2048), (5, 1, 1, 2048), (5, 2, 0, -2048)]
    assert run(spark, vectors[:1], 20) == []


def test_no_vectors(spark):
    assert run(spark, [], 3) == []


def test_rows_that_share_an_id_count_once_with_the_largest_vector(spark):
    vectors = [(0, [1.0, 2.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.5, 3.0]), (5, [2.0, 0.0]), (5, [2.0, 0.0])]
    single = [(0, [1.0, 2.0]), (1, [1.0, 0.0]), (5, [2.0, 0.0])]
    assert run(spark, vectors, 2) == brute_force(single, [0, 5], 2)


def test_few_queries_are_searched_in_many_tasks(spark):
    vectors = list(enumerate(np.random.default_rng(5).normal(size=(500, 4)).tolist()))
    rows = quantize(spark.createDataFrame(vectors, "key long, vector array<double>").repartition(10), "key", "vector")
    few = rows.where("id % 5 = 0")
    tasks = top_k(few, rows, 3, shard_rows=50)._jdf.queryExecution().logical().toString()
    assert "RepartitionByExpression [block" in tasks and ", 10" in tasks
    assert sorted(map(tuple, top_k(few, rows, 3, shard_rows=50).collect())) == brute_force(vectors, range(0, 500, 5), 3)


def test_a_known_score_leaves_terms_unread_and_loses_no_row():
    rng = np.random.default_rng(1)
    rows, query = rng.integers(-99, 99, (400, 16)), rng.integers(-99, 99, 16).astype(float)
    shard, scores = Shard(np.arange(400), rows), rows @ query
    for least in (-np.inf, np.sort(scores)[-30], scores.max(), scores.max() + 1):
        ids, found = shard.best(query, 7, 30, least)
        wanted = sorted((-s, i) for i, s in enumerate(scores) if s >= least and i != 7)[:30]
        assert list(zip(-found, ids)) == wanted
