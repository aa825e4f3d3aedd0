"""Exact top-k inner-product search by MaxScore, over shards of integer vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Terms probed between two looks at which rows can still reach the k-th best score.
PROBED = 8
#: Most partitions that pairs of query blocks and shards are dealt to.
MAX_PARTITIONS = 10_000


def quantize(vectors: DataFrame, id_col: str, vector_col: str, scale: float = 64.0) -> DataFrame:
    """Rows (id, v): each component x becomes floor(scale * x), computed as double.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    parts = F.col(vector_col).cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(parts, lambda x: F.floor(x * F.lit(float(scale)))).alias("v"),
    )


def _dense(lists: pa.ListArray, dims: int) -> np.ndarray:
    """Vectors as the rows of a matrix, shorter ones filled up with zeros."""
    out = np.zeros((len(lists), dims), np.int64)
    out[np.arange(dims) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy()
    return out


def _pack(vectors: DataFrame, size: int, dims: int, shards: int) -> DataFrame:
    """Vectors as matrices of up to `size` rows, dealt evenly to numbered shards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        ids, rows, held = [], [], 0

        def packed() -> pa.RecordBatch:
            matrix = np.concatenate(rows)
            width = 2 if np.abs(matrix).max(initial=0) < 2**15 else 8
            columns = [[shard % shards], [np.concatenate(ids).tobytes()], [width], [matrix.astype(f"i{width}").tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.int32(), pa.binary()))], names=["shard", "ids", "width", "vectors"])

        for batch in batches:
            for a in range(0, batch.num_rows, size):
                part = batch.slice(a, size)
                if held + part.num_rows > size:
                    yield packed()
                    ids, rows, held, shard = [], [], 0, shard + 1
                ids.append(part.column(0).to_numpy())
                rows.append(_dense(part.column(1), dims))
                held += part.num_rows
        if held:
            yield packed()

    return vectors.mapInArrow(run, "shard long, ids binary, width int, vectors binary")


class Shard:
    """One matrix of rows, held as postings: for each dimension, the components of all rows."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.postings = ids, np.ascontiguousarray(rows.T, np.float64)
        self.high, self.low = self.postings.max(axis=1), self.postings.min(axis=1)

    def best(self, query: np.ndarray, own: int, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows of at least the score `least`, without the row `own`.

        A term is a dimension. What a row gains from it is counted from the
        lowest contribution in the shard, so that gains are never negative.
        Terms are non-essential, from the smallest largest gain upwards, as long
        as a row that gains from them alone stays below `least`. The postings of
        the essential terms are read for all rows; the others are probed
        for those rows alone whose score can still reach `least`.
        """
        most, fewest = np.maximum(query * self.high, query * self.low), np.minimum(query * self.high, query * self.low)
        terms = np.argsort(fewest - most, kind="stable")
        reach = fewest.sum() + np.cumsum((most - fewest)[terms][::-1])[::-1]  # by gains from this term and all later ones
        split = int(np.count_nonzero(reach >= least))
        score = query[terms[:split]] @ self.postings[terms[:split]]
        rows = np.flatnonzero(self.ids != own)
        score = score[rows]
        for a in range(split, len(terms), PROBED):
            alive = score + most[terms[a:]].sum() >= least
            rows, score, probed = rows[alive], score[alive], terms[a : a + PROBED]
            score = score + query[probed] @ self.postings[np.ix_(probed, rows)]
        alive = score >= least
        return best_of(self.ids[rows[alive]], score[alive], k)


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest scores with their ids, equal scores by smaller id."""
    if len(scores) > k:
        near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def top_k(queries: DataFrame, rows: DataFrame, k: int = 20, query_block: int = 1024, shard_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the largest inner product for each query.

    Both inputs hold rows (id, v) from `quantize`. Every block of queries meets
    every shard of rows under a key of its own, so the work spreads over as many
    tasks as there are such pairs. A task carries each query's k-th best score
    on from one matrix of its shard to the next, and the best of all shards are
    merged per query.

    Ties go to the smaller vec_id, a row is never its own result, and queries
    get fewer than k results when there are fewer rows. Rows that share an id
    count as one, with the largest of their vectors. Vectors of unlike lengths
    are compared as if filled up with zeros. Without queries or rows the result
    is empty. Scores are exact: sums of integers in doubles, below 2^53.
    """
    spark = rows.sparkSession
    count, dims = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    if not dims:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    shards = -(-count // shard_rows)
    blocks = max(1, -(-queries.count() // query_block))
    partitions = min(blocks * shards, MAX_PARTITIONS)
    queries, rows = (x.groupBy("id").agg(F.max("v").alias("v")) for x in (queries, rows))
    asked = (
        queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("id", "v")).alias("queries"))  # about query_block of them, by the choice of blocks
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    )
    held = _pack(rows, shard_rows, dims, shards).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    key = ["block", "shard"]
    pairs = held.repartition(partitions, *key).join(asked.repartition(partitions, *key), key)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, query_ids, vectors, best = None, None, None, []

        def found() -> pa.RecordBatch:
            columns = [np.repeat(query_ids, [len(i) for i, _ in best]), np.concatenate([i for i, _ in best]), np.concatenate([s for _, s in best]).astype(np.int64)]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

        for batch in batches:
            for row in range(batch.num_rows):
                block, shard, ids, width, matrix = (batch.column(i)[row].as_py() for i in range(5))
                if key != (block, shard):
                    if best:
                        yield found()
                    key, asked = (block, shard), batch.column(5).slice(row, 1).flatten()
                    query_ids, vectors = asked.field("id").to_numpy(), _dense(asked.field("v"), dims).astype(np.float64)
                    best = [(np.empty(0, np.int64), np.empty(0))] * len(query_ids)
                ids = np.frombuffer(ids, np.int64)
                part = Shard(ids, np.frombuffer(matrix, f"i{width}").reshape(len(ids), dims))
                for q, (old_ids, old_scores) in enumerate(best):
                    least = old_scores[-1] if len(old_scores) == k else -np.inf
                    new_ids, new_scores = part.best(vectors[q], query_ids[q], k, least)
                    best[q] = best_of(np.concatenate([old_ids, new_ids]), np.concatenate([old_scores, new_scores]), k)
        if best:
            yield found()

    found = pairs.select(*key, "ids", "width", "vectors", "queries").mapInArrow(search, "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score).cast("int")).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
