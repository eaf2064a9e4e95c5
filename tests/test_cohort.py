"""Cohort cutoff and global numbering against sorting in Python."""

import random

import pytest

from wardlens.operators.cohort import first_n_cohort, row_numbers_by_key, smallest_n_cutoff


def _keys(kind, n=2000, seed=3):
    rnd = random.Random(seed)
    if kind == "dense":
        return list(range(5_000_000_000, 5_000_000_000 + n))
    if kind == "sparse":
        return rnd.sample(range(-10**12, 10**12), n)
    if kind == "clustered":
        return [7] + [10**15 + i for i in range(n // 2)] + rnd.sample(range(1, 10**6), n // 2)
    raise ValueError(kind)


@pytest.mark.parametrize("kind", ["dense", "sparse", "clustered"])
@pytest.mark.parametrize("n", [1, 2, 999, 1000, 1999, 5000])
def test_cutoff_is_the_nth_smallest_key(spark, kind, n):
    keys = _keys(kind)
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)], "k long").repartition(7)
    cutoff = smallest_n_cutoff(df, "k", n, buckets=16)
    ordered = sorted(keys)
    assert cutoff == (None if n >= len(keys) else ordered[n - 1])
    got = sorted(r[0] for r in first_n_cohort(df, n, key="k").collect())
    assert got == ordered[:n]


@pytest.mark.parametrize("kind", ["dense", "sparse", "clustered"])
def test_row_numbers_follow_key_order(spark, kind):
    keys = _keys(kind)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    got = {r["k"]: r["row_num"] for r in row_numbers_by_key(df, "k", partitions=6).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
