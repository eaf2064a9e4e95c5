"""Connected components of links that no single machine could hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.storage import stored

MOST = 1 << 18  # links that a task shortens at once, which takes some 20 MB


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links a, b, and the smallest one that they lead to from it."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[x] != root[y]).any():
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _shortened(links: DataFrame) -> DataFrame:
    """Links node, other that connect the same nodes, without the chains that lie in one task."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found() -> pa.RecordBatch:
            ends = (np.concatenate([batch.column(k).to_numpy() for batch in held]) for k in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(x) for x in smallest_reachable(*ends)], ["node", "other"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= MOST:
                yield found()
                held.clear()
        if held:
            yield found()

    return links.mapInArrow(find, "node long, other long")


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    Each task first shortens the chains among its own links.  Every round then takes the smallest
    label among the neighbours and then that label's own label, so long chains shorten by half or
    more.  Labels are stored each round, and its shuffle files go at once.  Links with a null end
    are ignored; direction and repeats don't matter.
    """
    one = links.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("other")).where("node is not null and other is not null")
    one = stored(_shortened(one.distinct()))
    both = one.union(one.select(F.col("other"), F.col("node")))
    labels = stored(both.groupBy("node").agg(F.min("other").alias("least"))
                    .select("node", F.least("node", "least").alias("component")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("other"), "component"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        step = (labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("label")))
        new = stored(step.join(labels.select(F.col("node").alias("label"), F.col("component").alias("further")), "label")
                     .select("node", "old", F.least("label", "further").alias("component")))
        done = new.where("old <> component").isEmpty()
        labels = new.select("node", "component")
        if done:
            return labels
