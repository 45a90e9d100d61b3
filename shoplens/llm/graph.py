"""Connected components of a large graph."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialized

EDGES_PER_PART = 500_000
LEAST_PARTS = 8


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one batch of edges: each node once, with the smallest node it reaches."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent[up]
                x = up
            return x

        for a, b in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        found = [(x, root(x)) for x in parent]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x for x, r in found if x != r], pa.int64()), pa.array([r for x, r in found if x != r], pa.int64())],
            names=["a", "b"],
        )


def _to_smallest(edges: DataFrame, parts: int, only_smaller: bool) -> DataFrame:
    """Connect the neighbours of every node to the smallest among them and the node."""
    sides = edges if only_smaller else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Stored on their own, the smallest ones leave Spark free to split the join at a node with very many neighbours.
    least = materialized(sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")).coalesce(parts))
    joined = sides.join(least, "a")
    if only_smaller:
        moved = joined.select("b", "least").union(least.select("a", "least"))
    else:
        moved = joined.where("b > a").select("b", "least")
    return materialized(moved.toDF("a", "b").where("a != b").distinct().coalesce(parts))


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node that has an edge; component is its smallest id.

    ``edges`` holds two long columns. Union-find collapses each batch of edges to a forest;
    the forests are then joined by repeatedly connecting all neighbours of a node to the
    smallest of them, first the larger neighbours and then the smaller ones, until nothing
    changes. That takes a number of steps logarithmic in the number of nodes, and no task
    holds all neighbours of a node. Only a count and a checksum reach the driver. Each step writes
    as many files as the edges need, since there are many steps and often few edges.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b")
    edges = materialized(edges.mapInArrow(_forest, "a long, b long"))
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        parts = LEAST_PARTS + state[0] // EDGES_PER_PART
        edges = _to_smallest(_to_smallest(edges, parts, False), parts, True)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
