"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import materialize


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest vertex reachable from each of ``0..n-1`` over links ``a[k] - b[k]``."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for at in (a, b, label[a], label[b]):
            np.minimum.at(new, at, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by one link from every vertex to its smallest one there."""
    for batch in batches:
        a, b = (batch.column(k).to_numpy() for k in (0, 1))
        ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
        label = local_components(len(ids), ends[: len(a)], ends[len(a) :])
        moved = label != np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every vertex of the long columns ``a, b``; the component is its smallest vertex.

    Each round points every vertex at its smallest neighbour, follows these
    pointers to their ends by doubling, and contracts the graph to the ends.
    Links within a batch are reduced to a forest first, so a group of copies
    costs one link per copy. Vertices without links don't appear.
    """
    links = materialize(links.select("a", "b").where("a != b").mapInArrow(_forests, "a long, b long"))
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        pointers = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("up")))
        while True:
            above = pointers.select(F.col("a").alias("up"), F.col("up").alias("top"))
            jumped = materialize(pointers.join(above, "up"))
            pointers = jumped.select("a", F.col("top").alias("up"))
            if jumped.where("top != up").isEmpty():
                break
        if labels is None:
            labels = pointers.select(F.col("a").alias("id"), F.col("up").alias("component"))
        else:
            moved = pointers.select(F.col("a").alias("component"), "up")
            labels = materialize(
                labels.join(moved, "component", "left").select(
                    "id", F.coalesce("up", "component").alias("component")
                )
            )
        left = pointers.select("a", F.col("up").alias("_a"))
        right = pointers.select(F.col("a").alias("b"), F.col("up").alias("_b"))
        links = materialize(
            links.join(left, "a").join(right, "b").where("_a != _b").select(
                F.col("_a").alias("a"), F.col("_b").alias("b")
            ).distinct()
        )
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return labels
