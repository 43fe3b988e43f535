"""Connected components of large edge tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Edges that a task connects at once before they are shuffled.
PIECE = 1 << 20


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the nodes 0 to n - 1, the smallest node that edges (a, b) lead to."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _stars(batches):
    """Replace the edges of every piece by edges to the smallest node of each of its components."""

    def star(piece: pa.Table) -> pa.RecordBatch:
        ids, ends = np.unique(np.concatenate([piece["a"].to_numpy(), piece["b"].to_numpy()]), return_inverse=True)
        root = smallest_reachable(len(ids), *np.split(ends, 2))
        other = root != np.arange(len(ids))
        return pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[root[other]])], ["u", "v"])

    piece, size = [], 0
    for batch in batches:
        piece.append(batch)
        size += batch.num_rows
        if size >= PIECE:
            yield star(pa.Table.from_batches(piece))
            piece, size = [], 0
    if size:
        yield star(pa.Table.from_batches(piece))


def _all_stars(pairs: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour, without further ones beyond it, or none."""
    ends = pairs.select(F.col("u").alias("id"), F.lit(1).alias("up")).unionByName(pairs.select(F.col("v").alias("id"), F.lit(0).alias("up")))
    return ends.groupBy("id").agg(F.sum("up").alias("ups"), F.count("*").alias("n")).where("ups > 1 or ups = 1 and n > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of an edge (a, b); component is the smallest id reachable.

    Tasks first connect the edges they hold. Then two steps alternate until only
    stars are left: every node links its larger neighbours, then its smaller
    ones, to the smallest node it knows. No node's neighbours are gathered in
    one place, and rounds grow with the logarithm of the longest path.
    Self-links and repeated edges are harmless; no edges give no rows.
    """
    pairs = stored(edges.where("a <> b").select("a", "b").mapInArrow(_stars, "u long, v long").distinct(), "edges")
    while not _all_stars(pairs):
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.join(smallest, "u").where("v > u and v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(smaller.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct(), "edges")
    roots = pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
