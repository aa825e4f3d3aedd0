"""Chat activity during broadcasts: messages and distinct authors within each broadcast's own time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlake.operators.running import running, salted_join
from castlake.schema import Tables

HOUR = 3_600_000_000
#: Spans are cut into hours, days of 24 hours, blocks of 24 days and so on.
STEP, LEVELS = 24, 6
_NEVER = -(2**62)


def count_below(values: np.ndarray, start: np.ndarray, stop: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each i, how many of values[start[i]:stop[i]] are smaller than limit[i].

    The values are replaced by their ranks and dealt by one bit after another,
    from the highest down; each question follows its limit's bits and keeps
    count of the values that leave it on the smaller side.
    """
    ordered = np.sort(values)
    ranks, limit = np.searchsorted(ordered, values), np.searchsorted(ordered, limit)
    total = np.zeros(len(limit), np.int64)
    for bit in reversed(range(len(values).bit_length())):
        one = (ranks >> bit & 1).astype(bool)
        zeros = np.concatenate([[0], np.cumsum(~one)])
        high, a, b = (limit >> bit & 1).astype(bool), zeros[start], zeros[stop]
        total += np.where(high, b - a, 0)
        start = np.where(high, zeros[-1] + start - a, a)
        stop = np.where(high, zeros[-1] + stop - b, b)
        ranks = np.concatenate([ranks[~one], ranks[one]])
    return total


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _count_pieces(key: tuple, sent: pa.Table, pieces: pa.Table) -> pa.Table:
    """Messages and newly seen authors for every piece of a broadcast, from the messages of its span."""
    n, m = len(sent), len(pieces)
    spans = [np.concatenate([_column(sent, c), np.tile(_column(pieces, c), 2)]) for c in ("span", "level", "channel_id")]
    edges = np.concatenate([_column(sent, "at"), _column(pieces, "start"), _column(pieces, "stop")])
    # an edge comes before the messages of its instant
    kind = np.concatenate([np.ones(n, np.int8), np.zeros(2 * m, np.int8)])
    order = np.lexsort((kind, edges, *spans))
    place = np.empty(n + 2 * m, np.int64)
    place[order] = np.cumsum(kind[order], dtype=np.int64)
    start, stop = place[n : n + m], place[n + m :]
    previous = _column(sent, "previous")[order[order < n]]
    new = count_below(previous, start, stop, _column(pieces, "start"))
    return pa.table({"stream_id": pieces.column("stream_id"), "messages": stop - start, "chatters": new})


def _pieces(start: Column, stop: Column) -> Column:
    """The spans (level, span) that together cover [start, stop), each at the highest level at which it fits."""
    low, high = F.floor(start / HOUR), F.ceil(stop / HOUR)
    edges = [(F.ceil(low / STEP**n), F.floor(high / STEP**n)) for n in range(LEVELS)]
    found = []
    for level, (up, down) in enumerate(edges):
        spans = _between(up, down)
        if level + 1 < LEVELS:
            above, below = edges[level + 1]
            around = F.concat(_between(up, above * STEP), _between(below * STEP, down))
            spans = F.when(above < below, around).otherwise(spans)
        found.append(_at_level(level, spans))
    return F.concat(*found)


def _at_level(level: int, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(level).alias("level"), s.alias("span")))


def _between(low: Column, high: Column) -> Column:
    return F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))


def broadcast_chat_report(t: Tables) -> DataFrame:
    """(stream_id, channel_id, message_count, chatter_count) while each broadcast was live, for every row of streams.

    A message counts for every broadcast of its chat's channel that has started
    and not ended at its time. Repeated rows count once.

    Broadcasts and messages are never paired. A message brings an author's
    first appearance in a broadcast exactly when the author's message before it
    is older than the broadcast, so counting messages by two times is enough.
    The time of a channel is cut into spans, which are spread over all tasks. A
    broadcast that still runs needs only the messages after its start and the
    authors whose last message is.
    """
    messages = t["messages"].where("timestamp is not null").select("message_id", "chat_id", "user_id", "timestamp").distinct()
    placed = salted_join(messages, t["chats"].select("chat_id", "channel_id"), "chat_id", "message_id").where("channel_id is not null")
    micros = "unix_micros(cast({} as timestamp))"
    sent = placed.select("channel_id", "user_id", F.expr(micros.format("timestamp")).alias("at"))
    streams = t["streams"].select(
        "stream_id", "channel_id", F.expr(micros.format("start_datetime")).alias("start"),
        F.expr(micros.format("end_datetime")).alias("stop"),
    )
    followed = running(
        sent, ["channel_id", "user_id"], F.floor(F.col("at") / HOUR), ["at"], latest={"previous": F.col("at")}, upto="before"
    ).select("channel_id", "at", F.coalesce("previous", F.lit(_NEVER)).alias("previous"))

    pieces = streams.where("start < stop").select("*", F.inline(_pieces(F.col("start"), F.col("stop"))))
    pieces = pieces.checkpoint()
    levels = [r.level for r in pieces.select("level").distinct().collect()]  # at most LEVELS
    spans = [F.struct(F.lit(n).alias("level"), F.floor(F.col("at") / (HOUR * STEP**n)).alias("span")) for n in levels or [0]]
    buckets = F.lit(4 * int(t["streams"].sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bucket = F.pmod(F.hash("channel_id", "level", "span"), buckets)
    counted = (
        followed.select("*", F.inline(F.array(*spans))).groupBy(bucket.alias("bucket"))
        .cogroup(pieces.groupBy(bucket.alias("bucket")))
        .applyInArrow(_count_pieces, "stream_id long, messages long, chatters long")
    )

    # From the latest time back: messages and last messages of authors at or after the start of what still runs.
    last = sent.groupBy("channel_id", "user_id").agg(F.max("at").alias("at"))
    back = (
        sent.selectExpr("channel_id", "-at back", "1 m", "0 c")
        .unionByName(last.selectExpr("channel_id", "-at back", "0 m", "1 c"))
        .unionByName(streams.where("stop is null").selectExpr("channel_id", "-start back", "0 m", "0 c", "stream_id"), allowMissingColumns=True)
    )
    open_ = running(
        back, ["channel_id"], F.floor(F.col("back") / HOUR), ["back"], sums={"messages": F.col("m"), "chatters": F.col("c")}, upto="peers"
    ).where("stream_id is not null").select("stream_id", "messages", "chatters")
    totals = counted.unionByName(open_).groupBy("stream_id").agg(F.sum("messages").alias("m"), F.sum("chatters").alias("c"))
    return t["streams"].select("stream_id", "channel_id").join(totals, "stream_id", "left").select(
        "stream_id", "channel_id", F.coalesce("m", F.lit(0)).alias("message_count"), F.coalesce("c", F.lit(0)).alias("chatter_count")
    )
