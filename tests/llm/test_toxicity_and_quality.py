import random

import pytest
from pyspark.sql import functions as F

from castlake.llm import quality, toxicity


def labelled_rows(bad_word, n, seed):
    """Made-up texts; those with label 1 hold the given word."""
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in ("ba", "ko", "li", "mu") for b in ("ran", "tes", "vil") for c in ("a", "um", "is", "")]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.choice([5, 40, 300]))
        if i % 3 == 0:
            text[rng.randrange(len(text))] = bad_word
        rows.append((" ".join(text), int(i % 3 == 0)))
    return rows


def test_toxic_texts_are_told_apart_on_held_out_rows(spark):
    schema = "text string, label int"
    model = toxicity.fit(spark.createDataFrame(labelled_rows("zgrok", 600, 1) + [("x", None), (None, 0)], schema))
    held_out = spark.createDataFrame(labelled_rows("Zgrok", 200, 2), schema)
    scored = held_out.select("label", toxicity.toxicity_score(model, F.col("text")).alias("p")).collect()
    assert sum((r.p >= 0.5) == r.label for r in scored) >= 0.97 * len(scored)


def test_toxicity_of_empty_texts_and_without_labels(spark):
    none = spark.createDataFrame([], "text string, label int")
    texts = spark.createDataFrame([(None,), ("",), ("a",)], "text string")
    model = toxicity.fit(none)
    assert [r[0] for r in texts.select(toxicity.toxicity_score(model, F.col("text"))).collect()] == [0.5] * 3


def test_sparse_hosts_stay_near_the_average(spark):
    good = [(f"These are ordinary words number {i} of a text, and it goes on.", 1) for i in range(60)]
    bad = [("@@ ## || " * 20 + str(i), 0) for i in range(60)]
    model = quality.fit(spark.createDataFrame(good + bad, "text string, label int"))
    rows = [(t, "clean", "a", 0.0) for t, _ in good] + [(t, "junk", "a", 0.0) for t, _ in bad] + [(bad[0][0], "tiny", None, 0.0), (None, None, "b", 0.0)]
    docs = spark.createDataFrame(rows, "text string, host string, path string, quality double")
    got = quality.with_quality(docs, model, F.col("host"), F.col("path")).collect()
    assert len(got) == len(rows)
    by_host = {r.host: r.host_quality for r in got}
    assert by_host["junk"] < by_host["tiny"] <= by_host["clean"]
    assert all((r.quality >= 0.5) == (r.host == "clean") for r in got if r.host in ("clean", "junk"))
    assert quality.with_quality(docs.limit(0), model, F.col("host"), F.col("path")).count() == 0


@pytest.mark.parametrize("text", ["", " ", "a", "\n\n", "||||"])
def test_every_text_can_be_measured(text):
    assert len(quality.measure(text)) == len(quality.FEATURES)
