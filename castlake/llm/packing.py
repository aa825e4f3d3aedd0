"""Best-fit packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.llm.tokenizing import encode_in_slices, encoder
from castlake.llm.worker_memory import one_by_one
from castlake.sources.storage import ensure_checkpoint_dir

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode each document, append `end_id`, and cut those longer than `max_tokens`.

    All pieces of a cut document are full but the first, which takes what is
    left over. A null text counts as empty: one piece with only the end id.
    Only doc_id and text are read; repeated rows give repeated pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, end = encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        for batch in one_by_one(batches):
            doc_ids = batch.column(0).to_pylist()
            for first, packed in encode_in_slices(enc, batch.column(1)):
                rows = []
                for doc_id, ids in zip(doc_ids[first:], packed):
                    ids += end
                    total = len(ids) // 4
                    head = total % max_tokens or max_tokens
                    cuts = [0, *range(min(head, total), total + 1, max_tokens)]
                    rows += [
                        (doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
                    ]
                columns = list(zip(*rows))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return rows.mapInArrow(cut, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and the offset of each item, and how full each bin is.

    Bins with equal room are kept on one stack, so an item looks at most at
    `capacity` stacks, found through a bit mask of the stacks in use.
    """
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    in_use, fill = 0, []
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[i]
        fits = in_use >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                in_use &= ~(1 << left)
        else:
            left, b = capacity, len(fill)
            fill.append(0)
        bins[i], offsets[i] = b, fill[b]
        fill[b] += size
        left -= size
        if left:
            room[left].append(b)
            in_use |= 1 << left
    return bins, offsets, np.array(fill, np.int64)


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    fan_in: int = 16,
    nearly_full: float = 0.995,
    num_partitions: int | None = None,
    max_items: int = 500_000,
) -> DataFrame:
    """Add sequence_id and offset: a gapless place for each piece in sequences of at most `capacity` tokens.

    `pieces` needs a `length` between 1 and `capacity` and may have any other
    columns but sequence_id and offset, which are replaced. They are stored
    first, so that no task holds the memory for making them beside that for
    packing. Each partition packs its own pieces by best fit and closes the
    sequences that are nearly full. The others travel on as single items:
    `fan_in` partitions at a time pack theirs together, again by best fit,
    until one partition is left. Sequences without room for the smallest one
    left are closed before each round. Where more than about `max_items` would
    meet in a partition, more partitions are kept, and packing ends when their
    number no longer falls. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    # a task that made pieces and packed them would need two Python workers, which Spark then keeps for all later tasks
    pieces = pieces.checkpoint()
    parts = num_partitions or max(1, pieces.rdd.getNumPartitions())
    limit = int(capacity * nearly_full)

    def pack_partition(level: int):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            frames = [f for f in frames if len(f)]
            if frames:
                rows = pd.concat(frames, ignore_index=True)
                bins, offsets, fill = best_fit(rows["length"].to_numpy(), capacity)
                base = (level << 56) + (TaskContext.get().partitionId() << 32)
                yield rows.assign(__bin=base + bins, __at=offsets, __fill=fill[bins])

        return run

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    placed = pieces.mapInPandas(pack_partition(0), f"{columns}, __bin long, __at long, __fill long").checkpoint()
    current, level, moves = placed, 0, None
    while parts > 1:
        # each sequence has one item at its start
        left = current.where((F.col("__at") == 0) & (F.col("__fill") < limit)).select(F.col("__bin").alias("__item"), F.col("__fill").alias("length"))
        sizes = {r["length"]: r["n"] for r in left.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most `capacity` rows
        longest = capacity - min(sizes, default=capacity)
        n_items = sum(n for length, n in sizes.items() if length <= longest)
        fewer = max(-(-parts // fan_in), -(-n_items // max_items))
        if not n_items or fewer >= parts:
            break
        level, parts = level + 1, fewer
        items = left.where(F.col("length") <= longest).repartition(parts, "__item").sortWithinPartitions("__item")
        current = items.mapInPandas(
            pack_partition(level), "__item long, length long, __bin long, __at long, __fill long"
        ).checkpoint()
        if moves is None:
            moves = current.select("__item", F.col("__bin").alias("__to"), F.col("__at").alias("__by"))
        else:
            step = current.select(F.col("__item").alias("__to"), F.col("__bin").alias("next"), F.col("__at").alias("more"))
            moves = moves.join(step, "__to", "left").select(
                "__item",
                F.coalesce("next", "__to").alias("__to"),
                (F.col("__by") + F.coalesce("more", F.lit(0))).alias("__by"),
            )
    kept = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    if moves is None:
        return placed.select(*kept, F.col("__bin").alias("sequence_id"), F.col("__at").alias("offset"))
    return placed.join(moves, placed["__bin"] == moves["__item"], "left").select(
        *kept,
        F.coalesce("__to", "__bin").alias("sequence_id"),
        (F.col("__at") + F.coalesce("__by", F.lit(0))).alias("offset"),
    )
