"""Keyed merges: upserts replace by key, additive loads are applied once."""

import os
import re
import uuid

from wardlens.operators.merge import add_counts, key_range, read_merged, stored_rows, upsert


def _path(scratch):
    return os.path.join(scratch, f"merge-{uuid.uuid4().hex}")


def test_upsert_replaces_and_is_repeatable(spark, scratch):
    path = _path(scratch)
    first = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    second = spark.createDataFrame([("b", 20), ("d", 40)], "k string, v int")
    upsert(first, path, "k", buckets=4, initialize=True)
    upsert(second, path, "k", buckets=4)
    once = sorted(tuple(r) for r in read_merged(spark, path).collect())
    upsert(second, path, "k", buckets=4)
    twice = sorted(tuple(r) for r in read_merged(spark, path).collect())
    assert once == twice == [("a", 1), ("b", 20), ("c", 3), ("d", 40)]


def test_additive_loads_apply_once(spark, scratch):
    path = _path(scratch)
    load1 = spark.createDataFrame([(1, 2), (2, 1)], "k long, n long")
    load2 = spark.createDataFrame([(2, 5), (3, 1)], "k long, n long")
    assert add_counts(load1, path, "k", "n", 1, buckets=3, initialize=True)
    assert add_counts(load2, path, "k", "n", 2, buckets=3)
    assert not add_counts(load2, path, "k", "n", 2, buckets=3)
    got = sorted(tuple(r) for r in read_merged(spark, path).select("k", "n").collect())
    assert got == [(1, 2), (2, 6), (3, 1)]


def test_range_buckets_leave_old_ranges_untouched(spark, scratch):
    path = _path(scratch)
    old = spark.createDataFrame([(k, 1) for k in range(0, 300)], "k long, v int")
    upsert(old, path, "k", buckets=key_range(100), initialize=True)
    before = {f for f in os.listdir(path) if f.startswith("_bucket=")}
    stamps = {f: os.path.getmtime(os.path.join(path, f)) for f in before}
    upsert(spark.createDataFrame([(350, 2), (120, 5)], "k long, v int"), path, "k",
           buckets=key_range(100))
    after = {f for f in os.listdir(path) if f.startswith("_bucket=")}
    assert after == before | {"_bucket=3"}
    assert os.path.getmtime(os.path.join(path, "_bucket=0")) == stamps["_bucket=0"]
    rows = dict(read_merged(spark, path).collect())
    assert len(rows) == 301 and rows[120] == 5 and rows[350] == 2 and rows[0] == 1


def test_only_touched_buckets_are_scanned(spark, scratch):
    path = _path(scratch)
    upsert(spark.range(300).selectExpr("id as k", "1 as v"), path, "k", buckets=key_range(100), initialize=True)
    stored = stored_rows(spark, path, spark.createDataFrame([(120,), (None,)], "k long"), "k", key_range(100))
    assert sorted(r.k for r in stored.select("k").collect()) == list(range(100, 200))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*_bucket", plan)
