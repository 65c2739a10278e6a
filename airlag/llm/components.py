"""Connected components of a large graph given as pairs of linked ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.llm.tables import written


def local_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node connected with it by these pairs) for every node but those smallest."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = place[: len(a)], place[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the pairs of each batch by a forest that connects the same nodes."""
    for batch in batches:
        if batch.num_rows:
            a, b = local_forest(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def connected_components(pairs: DataFrame) -> DataFrame:
    """(id, component) for every id of `pairs` (columns a and b, never null): the smallest id reachable.

    Each round points every node at its smallest neighbour and replaces both ends of the pairs by
    what they point at, which keeps connections and shrinks the graph by a constant factor or
    more; tasks first reduce their own pairs to forests, so a hub's pairs shrink before they move.
    No task or driver holds a component. Ids without pairs are not returned.
    """
    edges = written(pairs.select("a", "b").where("a <> b").mapInArrow(_forests, "a long, b long"), "pairs")
    found = None
    while edges.head(1):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        moves = lowest.where("low <> a")
        if found is None:
            found = lowest.select(F.col("a").alias("id"), F.col("low").alias("component"))
        else:
            found = (found.join(moves.select(F.col("a").alias("component"), "low"), "component", "left")
                     .select("id", F.coalesce("low", "component").alias("component")))
        found = written(found, "components")
        ends = (edges.join(moves.withColumnRenamed("low", "low_a"), "a", "left")
                .join(moves.select(F.col("a").alias("b"), F.col("low").alias("low_b")), "b", "left")
                .select(F.coalesce("low_a", "a").alias("a"), F.coalesce("low_b", "b").alias("b")))
        edges = written(ends.where("a <> b").distinct().mapInArrow(_forests, "a long, b long"), "pairs")
    if found is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found
