"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

# Edges that a task contracts at a time, which bounds its memory.
CONTRACTED_EDGES = 500_000


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """One row (``node``, ``component``) per node of the undirected graph ``edges``;
    ``component`` is the smallest node reachable, the node itself included.

    Each task first replaces its share of the edges by stars around the smallest node
    they connect. Then large-star and small-star steps alternate: each links every
    node's neighbours to the smallest one, so a chain of n nodes collapses in about
    log n rounds instead of n. A step is one partial-aggregated minimum and one join; no
    neighbour list is ever collected. Rows with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u is not null and v is not null")
    # Each edge once, from the larger node to the smaller; self-loops keep lone nodes.
    pairs = pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    # Fewer, larger shares contract further, and save small shuffles from many tiny blocks.
    shares = edges.sparkSession.sparkContext.defaultParallelism
    pairs = pairs.distinct().checkpoint()
    shares = max(shares, pairs.count() // CONTRACTED_EDGES + 1)
    pairs = pairs.coalesce(shares).mapInArrow(_contracted, pairs.schema).distinct().coalesce(shares).checkpoint()
    before = _fingerprint(pairs)
    while True:
        pairs = _small_star(_large_star(pairs, shares), shares).checkpoint()
        after = _fingerprint(pairs)
        if after == before:
            break
        before = after
    return pairs.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def _contracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same connections as stars: each node with the smallest one that it reaches."""
    root: dict = {}

    def find(x):
        while (up := root.setdefault(x, x)) != x:
            root[x] = root[up]
            x = up
        return x

    def stars() -> pa.RecordBatch:
        nodes = list(root)
        return pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(map(find, nodes), kind)], ["u", "v"])

    edges, kind = 0, None
    for batch in batches:
        kind = batch.schema.field(0).type
        for u, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find(u), find(v)
            root[max(a, b)] = min(a, b)
        edges += batch.num_rows
        if edges >= CONTRACTED_EDGES:
            yield stars()
            root.clear()
            edges = 0
    if root:
        yield stars()


def _fingerprint(pairs: DataFrame) -> tuple:
    # Two sums of hashes identify the edge set well enough to see that it stopped changing.
    row = pairs.agg(
        F.count(F.lit(1)),
        F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")),
        F.sum(F.hash("v", "u").cast("long")),
    ).first()
    return tuple(row)


def _large_star(pairs: DataFrame, shares: int) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = pairs.unionByName(pairs.where("u <> v").select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    moved = both.join(least, "u").where("v > u")
    # Each node also links to that neighbour, or to itself where it is the smallest.
    own = least.select(F.col("u"), F.col("m").alias("v")).coalesce(shares)
    return moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(own).distinct().coalesce(shares)


def _small_star(pairs: DataFrame, shares: int) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    moved = pairs.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select(F.col("u"), F.col("m").alias("v")).coalesce(shares)
    return moved.unionByName(own).distinct().coalesce(shares)
