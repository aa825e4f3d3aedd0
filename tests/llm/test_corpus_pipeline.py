"""Every stage of the corpus pipeline on small made-up documents, odd rows included."""

import pytest

import corpus_pipeline as pipeline

GOOD = "The committee met on Tuesday to discuss the new library, and most members agreed that the plan was sound. "
BAD = "$$$ >>> click ### 00 @@ !!! "
RUDE = "you are a worthless idiot and everyone hates you "
PASSAGE = "which of the following rivers flows north through eleven countries before it reaches the warm inland sea near an old harbour town"
SCHEMA = "doc_id long, text string, lang string, source string, quality string, passages int"


@pytest.fixture(scope="module")
def root(spark):
    """Labelled documents and a benchmark, all made up for the tests."""
    from castlake.sources.storage import fresh_dir, shared_dir

    folder = fresh_dir(shared_dir(spark), "pipeline-test")
    texts = [(i, f"{GOOD}Note {i}. {GOOD}", 1, 0) for i in range(60)]
    texts += [(100 + i, f"{BAD * 5}{i}", 0, 0) for i in range(60)] + [(200 + i, f"{GOOD}{RUDE * 3}{i}", 1, 1) for i in range(60)]
    spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, q, t) for i, _, q, t in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", f"own {i}", i) for i, t in texts], SCHEMA)


def kept(stage, spark, docs, root):
    got = stage(spark, docs, root)
    assert got.schema == docs.schema
    assert all(r.quality == f"own {r.doc_id}" and r.passages == r.doc_id for r in got.collect())
    return sorted((r.doc_id for r in got.collect()), key=str)


def test_bad_documents_go(spark, root):
    assert kept(pipeline.keep_good_quality, spark, documents(spark, [(1, GOOD * 3), (2, BAD * 9), (1, GOOD * 3)]), root) == [1, 1]


def test_toxic_documents_go(spark, root):
    assert kept(pipeline.drop_toxic, spark, documents(spark, [(1, GOOD), (2, GOOD + RUDE * 3), (3, None), (4, "")]), root) == [1, 3, 4]


def test_one_of_similar_documents_stays(spark, root):
    copies = [(5, GOOD), (3, GOOD.upper()), (3, GOOD.upper()), (None, GOOD), (None, GOOD), (7, None), (8, ""), (9, "something else")]
    assert kept(pipeline.keep_one_of_similar, spark, documents(spark, copies), root) == [3, 7, 8, 9, None]


def test_documents_with_benchmark_passages_go(spark, root):
    texts = [(1, GOOD), (2, f"{GOOD} {PASSAGE} {GOOD}"), (3, None)]
    assert kept(pipeline.drop_benchmark_passages, spark, documents(spark, texts), root) == [1, 3]


def test_packing_places_every_piece(spark, root):
    got = pipeline.pack_sequences(spark, documents(spark, [(1, GOOD), (2, None), (3, GOOD * 300)]), root).collect()
    assert {r.doc_id for r in got} == {1, 2, 3} and all(r.offset + r.length <= 2048 for r in got)


def test_empty_tables_stay_empty(spark, root):
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents(spark, []), root).count() == 0
