"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.common import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    self-links do not matter, and a link with a null end is no link. Returns
    one row ``(node, root)`` per node with a link to another node; the root
    itself is included. Each round first attaches every larger neighbour of a
    node to the smallest one around it, then every smaller neighbour, which
    shortens paths by halves; rounds end when the links form stars. The links
    never grow in number, and each round is written to the checkpoint folder.
    """
    edges = write_and_read(_ordered(links), "links")
    while True:
        turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        around = edges.unionByName(turned)
        lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _ordered(large)
        # every link points from its larger end b to a smaller end a
        lowest = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(lowest, "b").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("s"))
        after = write_and_read(_ordered(small.select(F.col("s.a").alias("a"), F.col("s.m").alias("b"))), "links")
        if _digest(after) == _digest(edges):
            break
        edges = after
    roots = edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return roots.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the smaller end in ``a``; self-links and null ends go."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Number of links and an order-free checksum, equal only for the same set of links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
