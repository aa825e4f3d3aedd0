import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from castlake.llm import packing
from castlake.llm.packing import best_fit, cut_documents, pack
from castlake.llm.tokenizing import default_tokenizer


def assert_gapless(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_places_each_item_once(lengths):
    bins, offsets, fill = best_fit(np.array(lengths, np.int64), 20)
    for b in range(len(fill)):
        places = sorted((offsets[i], lengths[i]) for i in range(len(lengths)) if bins[i] == b)
        assert [p for p, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) == fill[b] <= 20
    assert sum(f <= 10 for f in fill) <= 1


def test_rounds_over_many_partitions_come_near_the_least_number(spark):
    rows = spark.range(5000, numPartitions=40).select(
        F.col("id").alias("bin"), (F.pmod(F.xxhash64("id"), F.lit(700)) + 1).alias("length"), F.lit("x").alias("to")
    )
    packed = pack(rows, capacity=1000, fan_in=4).cache()
    assert packed.columns == ["bin", "length", "to", "sequence_id", "offset"]
    assert sorted(r["bin"] for r in packed.collect()) == list(range(5000))
    used, least = assert_gapless(packed.collect(), 1000), -(-packed.agg(F.sum("length")).first()[0] // 1000)
    assert least <= used <= 1.02 * least + 1


def test_one_length_fills_one_sequence_each(spark):
    packed = pack(spark.range(90, numPartitions=9).select("id", F.lit(60).cast("long").alias("length")), 100, fan_in=3)
    assert assert_gapless(packed.collect(), 100) == 90


def test_sequences_that_cannot_pair_are_not_gathered_in_one_partition(spark):
    def sequences_by_partition(lengths, **options):
        rows = spark.range(2000, numPartitions=40).select("id", lengths.cast("long").alias("length"))
        packed = pack(rows, 100, fan_in=8, **options).collect()
        assert len({r.id for r in packed}) == len(packed) == 2000
        assert_gapless(packed, 100)
        return Counter(s >> 32 for s in {r.sequence_id for r in packed})

    over_half = F.col("id") % 40 + 51
    assert max(sequences_by_partition(over_half).values()) == 50
    one_small = F.when(F.col("id") == 7, 5).otherwise(over_half)
    assert max(sequences_by_partition(one_small, max_items=200).values()) <= 300


def test_only_long_documents_are_cut_and_pieces_cover_them(spark):
    from tokenizers import Tokenizer

    texts = {1: "word " * 100, 2: None, 3: "", 4: "a b c", 5: "one two " * 8, 6: "x " * 15 + "x"}
    docs = spark.createDataFrame([(k, v, 0) for k, v in texts.items()] + [(4, "a b c", 1)], "doc_id long, text string, piece int")
    got = defaultdict(list)
    for r in cut_documents(docs, default_tokenizer(), max_tokens=16).collect():
        got[r.doc_id].append(r)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(set(got[doc_id]), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 16)))
        assert all(r.length == 16 for r in pieces[1:])
        at = 0
        for r in pieces:
            assert r.start == at and r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    assert len(got[4]) == 2


def test_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(cut_documents(docs, default_tokenizer())).count() == 0


def test_no_task_both_makes_and_packs_pieces(spark, tmp_path, monkeypatch):
    def noted(what):
        (tmp_path / f"{what} {TaskContext.get().taskAttemptId()}").touch()

    def make(frames):
        noted("made")
        yield from frames

    def pack_noted(lengths, capacity):
        noted("packed")
        return best_fit(lengths, capacity)

    monkeypatch.setattr(packing, "best_fit", pack_noted)
    rows = spark.range(40, numPartitions=4).select("id", F.lit(30).cast("long").alias("length"))
    assert pack(rows.mapInPandas(make, rows.schema), 100).count() == 40
    tasks = defaultdict(set)
    for file in tmp_path.iterdir():
        what, task = file.name.split()
        tasks[what].add(task)
    assert len(tasks["made"]) == 4 and len(tasks["packed"]) >= 4
    assert not tasks["made"] & tasks["packed"]
