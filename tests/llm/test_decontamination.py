import random

import numpy as np
import pytest

from castlake.llm.decontamination import Index, benchmark_passages, closest_stretches


def sentence(rng, n):
    return [f"{rng.choice('abcdefgh')}{rng.randrange(900)}" for _ in range(n)]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_closest_stretch_is_the_best_of_all():
    assert [edit_distance("kitten", "sitting"), edit_distance([1, 2], [1, 2]), edit_distance([1], [2, 3])] == [3, 0, 2]
    rng = np.random.default_rng(1)
    items, texts = rng.integers(1, 4, (60, 5)), rng.integers(1, 4, (60, 9))
    for item, text, edits, _, start, end in zip(items, texts, *closest_stretches(items, texts)):
        assert edits == min(edit_distance(item, text[a:b]) for a in range(10) for b in range(a, 10))
        assert edits == edit_distance(item, text[start:end])


def test_edited_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, rng.choice([12, 20, 35]))) for i in range(40)]
    docs, expected = [], {}
    for i, words in items:
        copy = list(words)
        for _ in range(i % 3):
            copy[rng.randrange(len(copy))] = "changed"
        text = " ".join(sentence(rng, 50) + [copy[0].upper(), *copy[1:-1], copy[-1] + "!"] + sentence(rng, 30))
        docs.append((i, text, "x"))
        expected[i] = (i, 50, len(words))
    docs += [(100 + i, " ".join(sentence(rng, 90)), "x") for i in range(40)] + [(200, None, "x"), (201, "", "x"), (202, "a b", None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, passages string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(90, None), (91, ""), (None, "q r")], "item_id long, text string")
    for block in (5000, 15):
        found = {r.doc_id: r.passages for r in benchmark_passages(frame, bench, block=block).collect()}
        assert len(found) == len(docs)
        hits = {i: (p[0].item_id, p[0].start_word, p[0].n_words) for i, p in found.items() if p}
        assert all(hits[i] == expected[i] for i in hits)
        assert len(hits) >= 0.97 * len(items)


def test_target_recall_on_random_edits():
    rng = random.Random(4)
    items = [(i, " ".join(sentence(rng, 30))) for i in range(30)]
    index, found = Index(items, 0.2, 0.99), 0
    for i, text in items * 5:
        words = text.split()
        for _ in range(6):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        found += any(m["item_id"] == i for m in index.search([" ".join(words)])[0])
    assert found >= 0.97 * 150


@pytest.mark.parametrize("before, after", [(0, 0), (40, 40)])
@pytest.mark.parametrize("kind", ["insert", "delete", "replace", "any"])
def test_target_recall_with_words_inserted_and_deleted(kind, before, after):
    rng = random.Random(5)
    items = [(i, sentence(rng, 30)) for i in range(30)]
    index, found = Index([(i, " ".join(w)) for i, w in items], 0.2, 0.99), 0
    for i, item in items * 10:
        words = list(item)
        for _ in range(6):
            edit, place = rng.choice(["insert", "delete", "replace"]) if kind == "any" else kind, rng.randrange(len(words))
            words[place : place + (edit != "insert")] = [] if edit == "delete" else [f"new{rng.randrange(10**6)}"]
        text = " ".join(sentence(rng, before) + words + sentence(rng, after))
        found += any(m["item_id"] == i and m["edits"] <= 6 for m in index.search([text])[0])
    assert found >= 0.97 * 300


def test_letters_of_any_alphabet_match_without_case():
    text = "la canción del niño español cayó aquí después straße größe привет мир"
    for item, document in ((text, text.upper()), (text.upper(), text)):
        assert Index([(1, item)], 0, 0.99).search([document])[0] == [{"item_id": 1, "start_word": 0, "n_words": 12, "edits": 0}]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_passages(docs, none).first().passages == []
    assert benchmark_passages(docs.limit(0), spark.createDataFrame([(1, "a b c")], none.schema)).count() == 0
