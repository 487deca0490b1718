"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.common import join_by_digest, saved


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it reaches: columns `node`, `root`.

    `links` has two long columns `a` and `b`; direction, repeats and self-links do not
    matter. Nodes without a link to another node are left out, so no links give an empty
    table.

    Every pass points each node's larger neighbours, then its smaller ones, at the
    smallest node among them, which needs a number of passes that grows with the logarithm
    of the graph's size. Each pass is written to the checkpoint folder. Nothing but a row
    count and a checksum reaches the driver."""
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                  .distinct())
    before = _checksum(edges)
    while before[0]:
        edges = saved(_to_smallest(_to_smallest_above(edges)))
        after = _checksum(edges)
        if after == before:
            break
        before = after
    return edges


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")),
                           F.bit_xor(F.xxhash64("root", "node"))).first())


def _to_smallest_above(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest of the node's neighbours and itself."""
    both = edges.select("node", F.col("root").alias("other")).union(
        edges.select(F.col("root").alias("node"), F.col("node").alias("other")))
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
    return (join_by_digest(both.where("other > node"), lowest, "node", "inner")
            .select(F.col("other").alias("node"), "root").distinct())


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    moved = (join_by_digest(edges, lowest, "node", "inner").where("root <> lowest")
             .select(F.col("root").alias("node"), F.col("lowest").alias("root")))
    return moved.union(lowest.select("node", F.col("lowest").alias("root"))).distinct()
