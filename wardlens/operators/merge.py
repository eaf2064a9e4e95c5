"""Keyed merges into Parquet result tables, touching only the affected buckets.

A merged table is Parquet partitioned by a bucket of its key: a hash bucket
``pmod(xxhash64(key), n)`` when ``buckets`` is a number, or any Column
function of the key, such as ``key_range(width)`` for keys that grow with
time (new loads then land in the newest ranges and leave older files alone).
A load rewrites only the buckets its keys fall into: the touched buckets are
read, combined with the load, checkpointed to the shared checkpoint folder
(so the write never reads the files it replaces, and a lost executor
recomputes from the checkpoint rather than from half-written files), then
written back with dynamic partition overwrite.

* ``upsert``: a load's rows replace the stored rows with the same key; rerunning
  a load gives the same table.
* ``add_counts``: a load's counts are added to the stored counts.  Each row
  remembers the loads already added to it, and a ledger lists applied loads,
  so reapplying a load (or finishing a half-committed one) adds nothing twice.
* ``OnceMerger``: any merge that isn't repeatable, such as appending to lists.  The
  merged buckets are stored whole before they replace the old ones, so a
  load that is applied again only copies what it stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"
APPLIED = "_applied_loads"

Buckets = int | Callable[[Column], Column]

# Consecutive keys per bucket: some 100 MB of a table with a key and a number or two.
KEY_RANGE = 1 << 23


def key_range(width: int) -> Callable[[Column], Column]:
    """Bucket by ranges of ``width`` consecutive numeric keys (numeric text allowed)."""
    def bucket(key: Column) -> Column:
        return F.floor(key.cast("long") / F.lit(width)).cast("long")
    return bucket


def bucket_of(key: Column, buckets: Buckets) -> Column:
    if callable(buckets):
        return buckets(key)
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("long")


def _bucketed(df: DataFrame, key: str, buckets: Buckets) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of(F.col(key), buckets))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _write(df: DataFrame, path: str, dynamic: bool) -> None:
    # One file per touched bucket instead of one per task and bucket.
    writer = df.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows without bookkeeping columns."""
    df = spark.read.parquet(path)
    return df.drop(BUCKET, APPLIED)


def stored_rows(spark: SparkSession, path: str, incoming: DataFrame, key: str, buckets: Buckets) -> DataFrame:
    """The stored rows, bucket column included, of the buckets that the keys of ``incoming`` fall into.

    The bucket numbers, at most one per folder, come to the driver, so that the
    scan leaves out all other folders.
    """
    touched = [row[0] for row in incoming.select(bucket_of(F.col(key), buckets)).distinct().collect()]
    return spark.read.parquet(path).where(F.col(BUCKET).isin([bucket for bucket in touched if bucket is not None]))


def upsert(updates: DataFrame, path: str, key: str, buckets: Buckets = 64,
           initialize: bool = False) -> None:
    """Insert new keys and replace existing ones; ``initialize`` starts an empty table."""
    spark = updates.sparkSession
    incoming = _bucketed(updates, key, buckets)
    if initialize or not path_exists(spark, path):
        _write(incoming, path, dynamic=False)
        return
    incoming = incoming.persist()  # used three times; a streaming batch would be computed anew
    stored = stored_rows(spark, path, incoming, key, buckets)
    kept = stored.join(incoming.select(key), key, "left_anti")
    merged = kept.unionByName(incoming).checkpoint(eager=True)
    incoming.unpersist()
    _write(merged, path, dynamic=True)


def add_counts(counts: DataFrame, path: str, key: str, value: str, load_id: int,
               buckets: Buckets = 64, initialize: bool = False) -> bool:
    """Add per-key ``value`` counts of load ``load_id``; False if it was applied already."""
    spark = counts.sparkSession
    ledger = f"{path.rstrip('/')}_loads"
    if initialize:
        spark.createDataFrame([], "load_id int").write.mode("overwrite").parquet(ledger)
    elif path_exists(spark, ledger):
        done = (spark.read.schema("load_id int").parquet(ledger)
                .where(F.col("load_id") == load_id).limit(1).count())
        if done:
            return False
    incoming = _bucketed(counts, key, buckets).select(
        key, BUCKET, F.col(value).alias("_add"))
    fresh = initialize or not path_exists(spark, path)
    if fresh:
        stored = incoming.limit(0).select(key, BUCKET, F.lit(0).cast("long").alias(value),
                                         F.array().cast("array<int>").alias(APPLIED))
    else:
        incoming = incoming.persist()
        stored = stored_rows(spark, path, incoming, key, buckets)
    joined = stored.join(incoming.drop(BUCKET), key, "full_outer")
    seen = F.coalesce(F.array_contains(F.col(APPLIED), F.lit(load_id)), F.lit(False))
    add = F.when(seen, F.lit(0)).otherwise(F.coalesce(F.col("_add"), F.lit(0)))
    applied = F.coalesce(F.col(APPLIED), F.array().cast("array<int>"))
    merged = joined.select(
        key, F.coalesce(F.col(BUCKET), bucket_of(F.col(key), buckets)).alias(BUCKET),
        (F.coalesce(F.col(value), F.lit(0)) + add).cast("long").alias(value),
        F.when(F.col("_add").isNotNull() & ~seen, F.array_append(applied, F.lit(load_id)))
        .otherwise(applied).alias(APPLIED)).checkpoint(eager=True)
    incoming.unpersist()
    _write(merged, path, dynamic=not fresh)
    spark.createDataFrame([(load_id,)], "load_id int").write.mode("append").parquet(ledger)
    return True


class OnceMerger:
    """Merges numbered loads into the table at ``path``, each exactly once, in ascending order.

    ``merge(stored, load)`` gets the stored rows of the buckets that the load's keys fall into and
    returns all rows of these buckets.  Its result is written beside the table first.  When a load
    comes again, because the job stopped before the load was noted as done, a complete result is
    used as it is; an incomplete one means that the table is still untouched.
    """

    def __init__(self, path: str, key: str, buckets: Buckets,
                 merge: Callable[[DataFrame, DataFrame], DataFrame]):
        self.path = path.rstrip("/")
        self.key = key
        self.buckets = buckets
        self.merge = merge
        self.made: str | None = None

    def __call__(self, load: DataFrame, load_id: int) -> None:
        spark = load.sparkSession
        result = f"{self.path}_merged/{load_id}"
        made = None
        if not path_exists(spark, f"{result}/_SUCCESS"):
            incoming = load.persist()  # used for its buckets and its rows
            stored = stored_rows(spark, self.path, incoming, self.key, self.buckets).drop(BUCKET)
            _bucketed(self.merge(stored, incoming), self.key, self.buckets).write.mode("overwrite").parquet(result)
            incoming.unpersist()
            made = result
        _write(spark.read.parquet(result), self.path, dynamic=True)
        if self.made:  # the load before this one is noted as done, or this one would not have come
            _delete(spark, self.made)
        self.made = made


def _delete(spark: SparkSession, path: str) -> None:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
