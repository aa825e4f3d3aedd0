import glob
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from castlake.llm.token_files import read_token_files, with_checksums, write_token_files
from castlake.llm.tokenizing import Encoder, default_tokenizer

TEXTS = [
    "Plain words, twice: plain words.", "", None, " leading", "trailing ", "two  spaces   three", "tab\tand\nline \n next",
    "it's 12 o'clock, don't", "a <|endoftext|> b", "x  <|endoftext|><|endoftext|>  y\n <|endo", "a  \n  b \n\n c\u00a0 d \u3000e", "café   naïve 　 你好 \U0001f600 end", "x " * 5000, "y" * 3000,
]


@pytest.fixture(scope="module")
def plain():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_encoded_once_give_the_ids_of_the_whole_text(plain):
    encoder = Encoder(default_tokenizer(), memory_bytes=400)
    for _ in range(2):
        got = [np.frombuffer(b, "<u4").tolist() for b in encoder.encode([t or "" for t in TEXTS])]
        assert got == [plain(t) for t in TEXTS]


def test_every_character_is_encoded_as_by_the_library(plain):
    encoder = Encoder(default_tokenizer())
    for start in range(0, 0x110000, 0x1000):
        text = "".join(f" {chr(c)}a{chr(c)} {chr(c)}{chr(c)}1" for c in range(start, start + 0x1000) if not 0xD800 <= c < 0xE000)
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain(text)


def test_other_tokenizers_encode_whole_texts():
    encoder = Encoder(default_tokenizer("word_bpe_49k.json"))
    assert not encoder.by_word
    expected = encoder.tokenizer.encode("Some Words here", add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(["Some Words here"])[0], "<u4").tolist() == expected


def test_files_give_back_every_id_in_document_order(spark, scratch, plain):
    rows = [(100 - i, t, "x", i) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 0), (100, TEXTS[0], "y", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, start int").repartition(3)
    write_token_files(docs, scratch, default_tokenizer(), num_partitions=4)
    got = sorted(read_token_files(spark, scratch).collect(), key=lambda r: r.start)
    expected = sorted(((d, t) for d, t, *_ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    at = 0
    for row, (doc_id, text) in zip(got, expected, strict=True):
        ids = [*plain(text), 0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, at, len(ids), ids)
        at += len(ids)
    sums = {(r.start, r.n_tokens): r.ids_crc32 for r in with_checksums(read_token_files(spark, scratch)).collect()}
    assert sums == {(r.start, r.n_tokens): zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got}


def test_a_filter_and_metadata_read_only_what_they_need(spark, scratch):
    docs = spark.range(200).selectExpr("id as doc_id", "repeat('word ', 20) as text")
    write_token_files(docs, scratch, default_tokenizer(), num_partitions=2)
    meta = read_token_files(spark, scratch, with_ids=False).where("doc_id = 7")
    plan = meta._jdf.queryExecution().executedPlan().toString()
    assert "ids" not in plan.split("ReadSchema")[1] and "EqualTo(doc_id,7)" in plan
    assert meta.collect()[0].start == 7 * 22


def test_files_have_the_encodings_and_page_indexes_that_selective_reads_need(spark, scratch):
    docs = spark.range(200).selectExpr("id as doc_id", "repeat('word ', 20) as text")
    write_token_files(docs, scratch, default_tokenizer(), num_partitions=1)
    (path,) = glob.glob(f"{scratch.removeprefix('file:')}/*.parquet")
    group = pq.ParquetFile(path).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "RLE_DICTIONARY" in columns["ids.list.element"].encodings
    assert all(c.has_offset_index for c in columns.values()) and columns["doc_id"].has_column_index


def test_no_documents(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), scratch, default_tokenizer())
    assert with_checksums(read_token_files(spark, scratch)).count() == 0
