"""Token ids of a corpus as Parquet files that can be read selectively.

Documents are encoded in ascending id order and written as one list column of
ids beside small metadata columns. Ids are dictionary-encoded and metadata
delta-encoded, row groups and pages have a set size, and every file carries
page indexes, so a reader can fetch the ids of a range of documents, or only
the metadata of all of them, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm.tokenizing import encode_in_slices, encoder

FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 0,
    num_partitions: int | None = None,
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Encode `text` of every document, append `end_id`, and write the ids under `path`.

    Files follow `doc_id` (nulls first, repeated ids by text). A null text
    counts as empty and has only the end id. Columns other than doc_id and
    text are not read. `part_start` counts the ids before a document within
    its file; `read_token_files` turns it into the place in the whole corpus.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    parts = num_partitions or max(1, rows.rdd.getNumPartitions())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, enc = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            doc_ids = batch.column(0)
            for first, packed in encode_in_slices(enc, batch.column(1)):
                sizes = np.array([len(p) // 4 + 1 for p in packed], np.int64)
                starts = at + np.cumsum(sizes) - sizes
                ids = np.frombuffer(b"".join([p + end for p in packed]), dtype="<i4")
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.slice(first, len(packed)),
                        pa.array(np.full(len(packed), part, np.int32)),
                        pa.array(starts),
                        pa.array(sizes),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                    ],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"],
                )
                at += int(sizes.sum())

    (
        rows.repartitionByRange(parts, F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
        .mapInArrow(encode, FILE_SCHEMA)
        .write.option("compression", "snappy")
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#ids.list.element", "true")
        .option("parquet.block.size", str(row_group_bytes))
        .option("parquet.page.size", str(page_bytes))
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids) of written token files; `start` counts all ids before the document.

    Only the metadata columns are read for `start`, and for the rows too
    unless `with_ids`; a filter on doc_id reads only the pages it needs.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    # One row per file, so the totals that are collected are bounded by the number of files.
    totals = sorted((r.part, r.n) for r in files.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before, rows = 0, []
    for part, n in totals:
        rows.append((part, before))
        before += n
    bases = spark.createDataFrame(rows, "part int, base long")
    placed = files.join(F.broadcast(bases), "part").withColumn("start", F.col("base") + F.col("part_start"))
    return placed.select("doc_id", "start", "n_tokens", *(["ids"] if with_ids else []))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace `ids` by n_tokens and the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            values, cuts = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(np.diff(cuts).astype(np.int64)),
                    pa.array([zlib.crc32(values[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.select("doc_id", "start", "ids").mapInArrow(check, schema)
