"""Clustering against a plain version that compares every vector with every centroid."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from wardlens.llm import clustering

COLUMNS = "vec_id long, embedding array<float>, cluster string"


def plainly(rows: list[tuple], clusters: int, rounds: int, size: int) -> list[tuple]:
    kept = [(key, [math.floor(256 * x) for x in vector]) for key, vector in rows
            if vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) for x in vector)]
    order = sorted((sha256(f"2:{key}".encode()).hexdigest(), vector) for key, vector in kept if key is not None)
    centroids = [vector for _, vector in order[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members: dict[int, list] = {}
        for _, vector in kept:
            members.setdefault(nearest(vector)[1], []).append(vector)
        for i, own in members.items():
            centroids[i] = [sum(parts) // len(own) for parts in zip(*own)]
    found = [(key, *nearest(vector)[::-1]) for key, vector in kept]
    inertia = {i: sum(d for _, c, d in found if c == i) for i in range(len(centroids))}
    return [(key, c, d, inertia[c], sum(inertia.values()), sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for key, c, d in found]


@pytest.mark.parametrize(("clusters", "count"), [(7, 200), (40, 30), (1, 20)])
def test_equals_comparing_all(spark, clusters, count):
    random = np.random.default_rng(clusters)
    rows = [(i, (random.integers(-3, 4, 6) / 256 * random.choice([1, 40])).tolist()) for i in range(count)]  # many ties
    rows += [rows[3], (None, rows[4][1]), (900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 7), (904, [1.0, None] * 3),
             (905, [math.nan] * 6), (906, [math.inf] * 6), (907, [-math.inf] + [0.0] * 5)]
    frame = spark.createDataFrame([(*row, "x") for row in rows], COLUMNS).repartition(3)
    progress = []
    found = clustering.cluster(frame, clusters, 4, 6, progress=lambda *step: progress.append(step)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, plainly(rows, clusters, 4, 6)))
    assert [step for step, _ in progress] == [0, 1, 2, 3, 4] and progress[-1][1] == found[0].inertia


def test_no_vectors(spark):
    assert clustering.cluster(spark.createDataFrame([], COLUMNS)).count() == 0
    assert clustering.cluster(spark.createDataFrame([(1, None, None)], COLUMNS)).count() == 0


def test_huge_components_do_not_overflow(spark):
    frame = spark.createDataFrame([(1, [3e38] * 64, None), (2, [-3e38] * 64, None), (3, [0.0] * 64, None)], COLUMNS)
    found = {r.vec_id: r.distance for r in clustering.cluster(frame, clusters=1, rounds=0).collect()}
    assert min(found.values()) == 0 and max(found.values()) == 64 * (2 if found[3] else 1) ** 2 * clustering.LARGEST ** 2
