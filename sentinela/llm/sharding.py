"""Deal documents to shards by a consistent-hash ring with bounded loads.

Every shard owns many points on a ring of hash values, and a document belongs to
the next point clockwise from its own hash. Each shard may hold its even part
of all bytes and a small slack; what finds its shard full moves on clockwise to
the next one that has room. So the shards are nearly equal, and when one is
added only its part and little else moves.

Documents with equal texts hash alike and share a shard, unless it fills up
between them. Only the bytes between neighbouring points come to the caller's
machine: one number for each point, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.llm.common import write_and_read, write_in_order


def ring(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """The points of all shards in ring order: their hash values and their shards.

    A shard's points depend on its own number alone, so more shards only add points.
    """
    points = [(xxhash.xxh64_intdigest(f"{s}/{v}") - (1 << 63), s) for s in range(shards) for v in range(virtual_nodes)]
    positions, owners = zip(*sorted(points))
    return np.array(positions, dtype=np.int64), np.array(owners)


def pour(loads: np.ndarray, owners: np.ndarray, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Fill the shards with the loads that lie before each point, overflow going clockwise.

    Returns the pieces in ring order: where each ends in the running sum of all
    loads, and its shard. Each round offers what is left to the next point.
    """
    room = np.full(owners.max() + 1, int(np.ceil(loads.sum() * (1 + slack) / (owners.max() + 1))))
    left, pieces, step = loads.copy(), [], 0
    while left.any():
        for arc in np.flatnonzero(left):
            shard = owners[(arc + step) % len(owners)]
            taken = min(left[arc], room[shard])
            if taken:
                pieces.append((arc, step, taken, shard))
                left[arc] -= taken
                room[shard] -= taken
        step += 1
    if not pieces:
        return np.zeros(1, dtype=np.int64), owners[:1]
    _, _, taken, shard = map(np.array, zip(*sorted(pieces)))
    return np.cumsum(taken), shard


def assign_shards(
    docs: DataFrame, shards: int = 8, virtual_nodes: int = 1024, slack: float = 0.002, carried: Column | None = None
) -> DataFrame:
    """One row per row of ``docs``: ``(carried, size, shard, slot)``.

    ``size`` is the text's UTF-8 bytes and one more; a null text has none, so it
    counts as 1. No shard holds more than its even part of all sizes, ``slack``
    of that and the documents at its borders. ``slot`` counts the rows of a shard from zero without
    gaps. ``carried`` is what tells the caller the rows apart, ``doc_id`` unless
    given. Repeated rows are dealt one by one; an empty table gives no rows.
    The same rows always get the same shards.
    """
    sized = docs.select(
        F.xxhash64("text").alias("position"),
        F.col("doc_id").alias("tie"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        (F.col("doc_id") if carried is None else carried).alias("carried"),
    )
    around = write_in_order(write_and_read(sized, "shard_sizes"), ["position", "tie", "size"], "shard_order")
    positions, owners = ring(shards, virtual_nodes)
    # rows after the last point belong to the first one, but stay at the end of the running sum
    loads = np.zeros(len(owners) + 1, dtype=np.int64)
    arc = _borders_before(positions, "left")
    for row in around.groupBy(arc("position").alias("arc")).agg(F.sum("size").alias("size")).collect():
        loads[row["arc"]] = row["size"]
    ends, piece_shards = pour(loads, owners, slack)

    summed = _with_running_sums(around)
    # a document at a border goes where its middle lies
    piece = _borders_before(ends, "right")((F.col("before") + F.col("size") / 2).cast("long"))
    shard = F.element_at(F.lit(piece_shards.tolist()), (F.col("piece") + 1).cast("int"))
    dealt = summed.select("carried", "size", "row", piece.alias("piece")).withColumn("shard", shard)
    return _with_slots(write_and_read(dealt, "shard_pieces"))


def _borders_before(borders: np.ndarray, side: str):
    """Column function: how many of the sorted ``borders`` come before a value."""

    @F.pandas_udf("long")
    def count(values: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for v in values:
            yield pd.Series(np.searchsorted(borders, v.to_numpy(), side=side))

    return count


def _with_running_sums(around: DataFrame) -> DataFrame:
    """Rows in ring order with their number ``row`` and the size ``before`` them, both over the whole table."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    starts = around.groupBy("part").agg(F.count("*").alias("rows"), F.sum("size").alias("sizes")).select(
        "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("sizes").over(earlier), F.lit(0)).alias("size_before"),
    )
    in_part = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return around.withColumn("upto", F.sum("size").over(in_part)).join(starts, "part").select(
        "carried", "size", (F.col("rows_before") + F.col("place")).alias("row"),
        (F.col("size_before") + F.col("upto") - F.col("size")).alias("before"),
    )


def _with_slots(dealt: DataFrame) -> DataFrame:
    """Number the rows of every shard: pieces in ring order, and rows in order inside a piece."""
    pieces = dealt.groupBy("shard", "piece").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("shard", "piece", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("start"))
    # at most a few pieces for each point of the ring, whatever the size of the table
    return dealt.join(F.broadcast(starts), ["shard", "piece"]).select(
        "carried", "size", F.col("shard").cast("int").alias("shard"), (F.col("start") + F.col("row")).alias("slot")
    )
