"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.common import stored

#: Edges that a task looks at together.
EDGES_AT_ONCE = 1 << 20


def stars(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the same nodes as ``u`` to ``v`` do: one from each node to the
    smallest node of its component, if that is another one."""
    nodes, places = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = np.split(places, 2)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _fewer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the edges of a task by stars, so that edges that connect nothing new are not moved."""
    u, v, size = [], [], 0
    for batch in batches:
        u.append(batch["u"].to_numpy())
        v.append(batch["v"].to_numpy())
        size += len(u[-1])
        if size >= EDGES_AT_ONCE:
            a, b = stars(np.concatenate(u), np.concatenate(v))
            u, v, size = [a], [b], len(a)
            if 2 * size >= EDGES_AT_ONCE:
                yield pa.record_batch([pa.array(a), pa.array(b)], ["u", "v"])
                u, v, size = [], [], 0
    if size:
        yield pa.record_batch([*map(pa.array, stars(np.concatenate(u), np.concatenate(v)))], ["u", "v"])


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, or is one that others link to."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up")).union(links.select("v", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("up").alias("links"), F.min("up").alias("least")).where("links > least").isEmpty()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """One row (``node``, ``component``) per node that has an edge to another node;
    the component is named by its smallest node.

    Each task first drops the edges that connect nothing new among its own. Then two steps
    alternate until only stars are left: every node hands its larger neighbours to its smallest
    neighbour, then its smaller ones. That takes about log(nodes) turns. Each turn is stored.
    """
    given = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v")
    links = stored(given.mapInArrow(_fewer, "u long, v long").distinct(), "component-edges")
    while not _settled(links):
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        parent = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(parent, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        links = stored(small.union(parent).distinct(), "components")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct()
    )
