"""Groups of near-duplicate documents: an exact n-gram Jaccard join.

Two documents link when the distinct runs of words that they share are at
least a given share of all their runs. Similar sets must share one of their
rarest runs, so each document is put on a tile for each of those and for its
size band. Pairs on a tile are compared by hashed bitmaps first: the bits in
which they differ bound the overlap from above. Only pairs that may still link
have their sorted runs intersected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.operators.components import components
from castlake.llm.words import in_slices, mix, shingle_sets
from castlake.llm.worker_memory import one_by_one
from castlake.sources.storage import ensure_checkpoint_dir

COUNTERS = 1 << 22
_CHUNK = 1 << 16
#: How often documents are compared with a random one of another group before whole tiles are.
MIDDLE_ROUNDS = 2


def _bucket(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(42)).astype(np.int64)


def frequency_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How frequent the runs of each of COUNTERS hash buckets are, counted over all documents, as a power of two.

    The table has a fixed size however large the corpus is. It only decides
    which runs count as rare; results do not depend on it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in one_by_one(batches):
            for _, texts in in_slices(batch.column(0).to_pylist()):
                np.add.at(total, _bucket(np.concatenate(shingle_sets(texts, size))), 1)
        chunks = [c.astype(np.min_scalar_type(c.max())) for c in total.reshape(-1, _CHUNK)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(chunks)), pa.int32()), pa.array([zlib.compress(c, 1) for c in chunks])], names=["chunk", "counts"]
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in one_by_one(batches):
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = zlib.decompress(counts)
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts, f"u{len(counts) // _CHUNK}").astype(np.int64)
        # quarters of a power of two fit in one byte, so that little is sent to the driver
        steps = [np.floor(4 * np.log2(np.maximum(s, 1))).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array(steps, pa.binary()), pa.array([int(s.sum()) for s in sums.values()], pa.int64())],
            names=["chunk", "steps", "total"],
        )

    parts = docs.select("text").mapInArrow(count, "chunk int, counts binary").repartition(COUNTERS // _CHUNK, "chunk")
    rows = parts.mapInArrow(add, "chunk int, steps binary, total long").collect()
    usual = sum(row.total for row in rows) / COUNTERS + 1
    level_of = np.maximum(0, np.floor(np.arange(256) / 4 - np.log2(usual)) + 2).astype(np.uint8)
    levels = np.full((COUNTERS // _CHUNK, _CHUNK), level_of[0])
    for row in rows:
        levels[row.chunk] = level_of[np.frombuffer(row.steps, np.uint8)]
    return levels.ravel()


def _signature(runs: np.ndarray, band: int) -> np.ndarray:
    """The parity of the runs that fall on each of 4 * 2^band bits, as 64-bit words."""
    bits = max(64, 4 << band)
    odd = np.bincount((runs & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _describe(docs: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """One row per document: set size, a 128-bit fingerprint of the set, size band, bitmaps and tiles.

    Band b holds the sets of 2^b runs and more. A set that may link with
    smaller ones in lower bands is put on their tiles too, and `bits` holds a
    bitmap as wide as theirs for each, the set's own first.
    """
    arrow = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("n", pa.int64()),
            ("mark1", pa.int64()),
            ("mark2", pa.int64()),
            ("band", pa.int32()),
            ("bits", pa.list_(pa.list_(pa.int64()))),
            ("tiles", pa.list_(pa.int64())),
        ]
    )
    schema = "doc_id long, n long, mark1 long, mark2 long, band int, bits array<array<long>>, tiles array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            ids = batch.column(0).to_pylist()
            for first, texts in in_slices(batch.column(1).to_pylist()):
                rows = []
                for doc_id, runs in zip(ids[first:], shingle_sets(texts, size)):
                    n = len(runs)
                    marks = [mix(runs + np.uint64(k)).sum(dtype=np.uint64).view(np.int64) for k in (1, 2)]
                    prefix = n - -(-percent * n // 100) + 1 if n else 0
                    order = np.argsort(levels[_bucket(runs)].astype(np.uint64) << np.uint64(56) | mix(runs) >> np.uint64(8))
                    rare, band = runs[order[:prefix]], n.bit_length() - 1
                    # from the set's own band down to that of the smallest set it may link with
                    bands = range(band, (-(-percent * n // 100)).bit_length() - 2, -1) if n else ()
                    tiles = np.concatenate([mix(rare + np.uint64(b)) for b in bands]) if n else rare
                    rows.append((doc_id, n, *marks, band, [_signature(runs, b) for b in bands], tiles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _similar_size(percent: int) -> Column:
    return 100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")


def _room_behind(percent: int, x: str, y: str) -> Column:
    """Whether sets x and y can overlap enough if the run of their tile is the first that they share.

    Runs are in one order for all sets, so nothing before the run is shared. A
    pair that links meets on the tile of its first shared run and passes there.
    """
    total = F.col(f"{x}.n") + F.col(f"{y}.n")
    return (100 + percent) * F.least(F.col(f"{x}.n") - F.col(f"{x}.place"), F.col(f"{y}.n") - F.col(f"{y}.place")) >= percent * total


def _may_link(percent: int) -> Column:
    """Whether the sizes and bitmaps of sets a and b leave room for the overlap that a link needs."""
    shared_band = F.least("a.band", "b.band")
    a_bits, b_bits = (F.element_at(f"{x}.bits", F.col(f"{x}.band") - shared_band + 1) for x in "ab")
    differ = F.aggregate(
        F.zip_with(a_bits, b_bits, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x
    )
    total = F.col("a.n") + F.col("b.n")
    most = F.floor((total - differ) / 2)
    return _similar_size(percent) & (100 * most >= percent * (total - most))


def _compare(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """The pairs (a_id, b_id) that may still link by size and bitmap, as (a, b)."""
    return (
        pairs.join(bitmaps.alias("b"), F.col("b_id") == F.col("b.doc_id"))
        .join(bitmaps.alias("a"), F.col("a_id") == F.col("a.doc_id"))
        .where(_may_link(percent))
        .select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    )


def _sets_of(docs: DataFrame, pairs: DataFrame, size: int, broadcast_ids: int = 1_000_000) -> DataFrame:
    """The sorted runs of the documents in `pairs`; up to `broadcast_ids` of them are looked up without moving texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            for first, texts in in_slices(batch.column(1).to_pylist()):
                runs = pa.array([s.tobytes() for s in shingle_sets(texts, size)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), runs], names=["doc_id", "runs"])

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if ids.limit(broadcast_ids + 1).count() <= broadcast_ids:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_semi").mapInArrow(run, "doc_id long, runs binary")


def _intersect(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose sorted runs overlap enough."""
    pairs = pairs.checkpoint()
    sets = _sets_of(docs, pairs, size)
    left = sets.select(F.col("doc_id").alias("a"), F.col("runs").alias("a_runs"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("runs").alias("b_runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_by_one(batches):
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                shared = int((y[at] == x).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "a_runs", "b_runs")
    return joined.mapInArrow(run, "a long, b long")


def _still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(tile, doc_id, group) for the tiles whose members are not all in one group yet."""
    grouped = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "tile", "doc_id", "n", "place", F.coalesce("component", "doc_id").alias("group")
    )
    mixed = grouped.groupBy("tile").agg(F.min("group").alias("g1"), F.max("group").alias("g2")).where("g1 < g2")
    return grouped.join(mixed.select("tile"), "tile")


def group_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of `docs` (doc_id, text).

    `n_shingles` counts the distinct runs of `size` words (A-Z as a-z, words
    split at white space); a text with fewer words is one run. Documents link
    when their sets overlap by `percent` of their union, and component_id is
    the smallest doc_id that links lead to. Texts that are null or have no
    words link with nothing. Rows that repeat an id count as one document
    with several texts; rows with a null id are returned with a null component.

    Copies with equal sets are reduced to one document first. Each document is
    then compared with the smallest one that it shares a tile with, and after
    that with random ones of other groups, which joins groups of near copies
    without comparing all of their pairs. Tiles that still hold more than one
    group compare documents of different groups, so that no link between groups
    is missed; where the shared run lies too far back in a set for enough
    overlap behind it, the pair is not made.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = _describe(docs, size, percent, frequency_levels(docs, size)).checkpoint()
    marks = ["n", "mark1", "mark2"]
    sizes = described.select("doc_id", *marks)
    copies = sizes.where("n > 0 and doc_id is not null").groupBy(*marks).agg(F.min("doc_id").alias("first")).checkpoint()
    firsts = described.join(copies.withColumnRenamed("first", "doc_id"), ["doc_id", *marks]).dropDuplicates(["doc_id", *marks])
    firsts = firsts.checkpoint()
    bitmaps = firsts.select("doc_id", "n", "band", "bits")

    prefix = F.col("n") - F.ceil(percent * F.col("n") / 100) + 1
    on_tiles = firsts.select("doc_id", "n", prefix.alias("prefix"), F.posexplode("tiles").alias("at", "tile"))
    on_tiles = on_tiles.select("tile", "doc_id", "n", (F.col("at") % F.col("prefix")).cast("int").alias("place")).repartition("tile")
    shared = on_tiles.groupBy("tile").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    members = on_tiles.join(shared.where("least < most").select("tile", "least"), "tile").checkpoint()
    # one partner for each document: the smallest that it shares a tile with
    stars = members.where("least < doc_id").groupBy("doc_id").agg(F.min("least").alias("least"))
    near = _compare(stars.select(F.col("least").alias("a_id"), F.col("doc_id").alias("b_id")), bitmaps, percent)
    groups = components(_intersect(near, docs, size, percent))

    for round_ in range(MIDDLE_ROUNDS):
        apart = _still_apart(members, groups)
        middle = apart.groupBy("tile").agg(F.min_by(F.struct("doc_id", "group"), F.xxhash64("doc_id", "tile", F.lit(round_))).alias("middle"))
        others = apart.join(middle, "tile").where("group != middle.group").groupBy("doc_id").agg(
            F.min_by("middle.doc_id", F.xxhash64("tile", F.lit(round_))).alias("middle")
        )
        pairs = others.select(F.least("doc_id", "middle").alias("a_id"), F.greatest("doc_id", "middle").alias("b_id"))
        joined = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        near = _compare(pairs.distinct(), bitmaps, percent)
        groups = components(joined.unionByName(_intersect(near, docs, size, percent)))

    apart = _still_apart(members, groups)
    crossing = _compare(
        apart.alias("a")
        .join(apart.alias("b"), F.col("a.tile") == F.col("b.tile"))
        .where((F.col("a.group") < F.col("b.group")) & _similar_size(percent) & _room_behind(percent, "a", "b"))
        .select(F.col("a.doc_id").alias("a_id"), F.col("b.doc_id").alias("b_id"))
        .distinct(),
        bitmaps,
        percent,
    )
    joined = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = components(joined.unionByName(_intersect(crossing, docs, size, percent)))

    placed = copies.join(groups, copies["first"] == groups["node"], "left").select(
        *marks, F.coalesce("component", "first").alias("component")
    )
    smallest = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sizes.join(placed, marks, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), smallest.alias("component_id")
    )
