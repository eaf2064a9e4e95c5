"""Cluster vectors around centroids, in whole numbers, so that every run gives the same result.

The nearest centroid is found by equal-average equal-variance search: centroids lie in order
of their mean component, and a vector looks outward from its own mean.  Two vectors are at
least as far apart as their means, and their deviations around them, tell; a centroid that is
too far by that measure is passed over, and once the mean alone is too far, so are all beyond.
What remains is compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 27  # components beyond it count as it; squared distances then fit into a long
SLICE = 16_384  # vectors searched at once
SAFE = 1 - 1e-9  # bounds are fractions; rounding must not reject an equally near centroid


class Centroids:
    """Whole-number centroids in order of their means."""

    def __init__(self, points: np.ndarray):
        self.number = np.argsort(points.sum(axis=1), kind="stable")
        self.points = points[self.number]
        self.mean, self.deviation = _spread(self.points)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each vector: number of the nearest centroid (the smaller of equally near ones), squared distance."""
        mean, deviation = _spread(vectors)
        size = vectors.shape[1]
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        cluster = np.zeros(len(vectors), np.int64)
        above = np.searchsorted(self.mean, mean)
        below = above - 1
        searching = np.arange(len(vectors))
        while len(searching):
            # The nearer in mean of the next centroids below and above.
            low, high = below[searching], above[searching]
            down = np.where(low >= 0, mean[searching] - self.mean[low], np.inf)
            up = np.where(high < len(self.mean), self.mean[np.minimum(high, len(self.mean) - 1)] - mean[searching], np.inf)
            lower = down <= up
            at = np.where(lower, low, high)
            bound = size * np.minimum(down, up) ** 2
            near = bound * SAFE <= best[searching]
            searching, at, bound, lower = searching[near], at[near], bound[near], lower[near]
            below[searching] -= lower
            above[searching] += ~lower
            bound += (deviation[searching] - self.deviation[at]) ** 2
            close = bound * SAFE <= best[searching]
            these, at = searching[close], at[close]
            apart = vectors[these] - self.points[at]
            distance = np.einsum("ij,ij->i", apart, apart)
            number = self.number[at]
            better = (distance < best[these]) | ((distance == best[these]) & (number < cluster[these]))
            best[these[better]], cluster[these[better]] = distance[better], number[better]
            searching = searching[(below[searching] >= 0) | (above[searching] < len(self.mean))]
        return cluster, best


def _spread(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean component, and length of what differs from it."""
    mean = vectors.mean(axis=1)
    return mean, np.sqrt(((vectors - mean[:, None]) ** 2).sum(axis=1))


def whole_numbers(embedding: Column, scale: int) -> Column:
    """floor(scale * component) as longs."""
    return F.transform(embedding.cast("array<double>"), lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))))


def usable(embedding: Column, size: int) -> Column:
    """Whether it has exactly ``size`` components, none null, NaN or infinite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(embedding) == size) & finite, F.lit(False))


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            part = batch.slice(start, SLICE)
            yield part, part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _totals(vectors: DataFrame, points: np.ndarray) -> list:
    """Per centroid with vectors: cluster, vectors, distance (sum), parts (sums of their components).  As many rows as centroids at most."""
    count, size = points.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(points)
        sums = np.zeros((count, size + 2), np.int64)
        for _, own in _slices(batches, size):
            cluster, distance = centroids.nearest(own)
            np.add.at(sums, cluster, np.column_stack([np.ones_like(distance), distance, own]))
        yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), *map(pa.array, sums.T)], ["cluster", *map(str, range(size + 2))])

    columns = [f"`{i}`" for i in range(size + 2)]
    partial = vectors.select("vector").mapInArrow(add, "cluster int, " + ", ".join(f"{c} long" for c in columns))
    return partial.groupBy("cluster").agg(*(F.sum(c) for c in columns)).where("`sum(0)` > 0").collect()


def cluster(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2,
            progress: Callable[[int, int], None] | None = None) -> DataFrame:
    """Per usable vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    ``embeddings`` has vec_id and embedding; vectors of another length, or with null, NaN or infinite
    components, are left out.  The others become whole numbers, floor(scale * component).  The first
    centroids are the vectors whose ids have the smallest SHA-256 of "seed:id".  In each round the
    vectors go to their nearest centroids (squared distance; ties to the smaller number), which then
    move to the means of their vectors, rounded down; those without vectors stay.  Each row is a
    vector of its own, also with a repeated or null id, but those without an id start no centroid.
    With fewer vectors than ``clusters`` there are fewer centroids.  ``progress`` gets each round's
    number and its inertia.
    """
    vectors = embeddings.where(usable(F.col("embedding"), size)).select("vec_id", whole_numbers(F.col("embedding"), scale).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(order, "vector").limit(clusters).collect()
    points = np.array([row["vector"] for row in first], np.int64).reshape(-1, size)
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(points):
        return embeddings.sparkSession.createDataFrame([], schema)
    for step in range(rounds + 1):
        totals = _totals(vectors, points)
        if progress:
            progress(step, sum(row[2] for row in totals))
        if step < rounds:
            points = points.copy()
            for number, count, _, *parts in totals:
                points[number] = [part // count for part in parts]
    spread = {row[0]: row[2] for row in totals}
    inertia = np.array([spread.get(i, 0) for i in range(len(points))], np.int64)
    digests = np.array([sha256(",".join(map(str, point)).encode()).hexdigest() for point in points.tolist()])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(points)
        for part, own in _slices(batches, size):
            found, distance = centroids.nearest(own)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance), pa.array(inertia[found]),
                 pa.array(np.full(len(found), inertia.sum())), pa.array(digests[found])],
                ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return vectors.mapInArrow(assign, schema)
