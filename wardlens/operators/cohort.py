"""Cohorts and global numbering by key order, without a single-task sort.

``first_n_cohort`` finds the exact N-th smallest key with a few histogram
passes (each returns at most ``buckets`` rows to the driver) and then keeps
the cohort with a plain ``key <= cutoff`` filter, which Spark pushes into the
Parquet scan of every table that carries the key.  A top-k sort would instead
send N rows from every input partition to one task.

``row_numbers_by_key`` numbers rows by global key order: a range-partitioned
sort, a per-partition count, and a prefix sum over the (few) partition
counts.  The sorted data is checkpointed to the shared checkpoint folder so
partition ids and positions are fixed before they are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_COHORT_SIZE = 100_000


def smallest_n_cutoff(df: DataFrame, key: str, n: int, buckets: int = 1024):
    """Exact value of the ``n``-th smallest non-NULL ``key`` (keys unique).

    Returns None when there are at most ``n`` keys.  Each pass counts keys per
    equal-width bucket of the remaining range and narrows the range to the
    bucket holding the ``n``-th key; ranges shrink ``buckets``-fold per pass.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    keys = df.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    total, lo, hi = keys.agg(F.count(F.lit(1)), F.min("k"), F.max("k")).first()
    if total <= n:
        return None
    need = n
    while True:
        width = hi - lo + 1
        step = max(1, -(-width // buckets))
        hist = (keys.where(F.col("k").between(lo, hi))
                .groupBy(F.call_function("div", F.col("k") - F.lit(lo), F.lit(step)).alias("b"))
                .agg(F.count(F.lit(1)).alias("c"), F.max("k").alias("m"))
                .orderBy("b").collect())
        seen = 0
        for b, c, m in hist:
            if seen + c >= need:
                if seen + c == need:
                    return m
                lo, hi = lo + b * step, min(hi, lo + b * step + step - 1)
                need -= seen
                break
            seen += c
        else:
            raise RuntimeError("cutoff search lost the target rank")


def first_n_cohort(encounters: DataFrame, n: int = DEFAULT_COHORT_SIZE,
                   key: str = "encounter_key") -> DataFrame:
    """The ``n`` smallest ``key`` values of ``encounters`` (all if fewer)."""
    cutoff = smallest_n_cutoff(encounters, key, n)
    keys = encounters.select(key).where(F.col(key).isNotNull())
    return keys if cutoff is None else keys.where(F.col(key) <= F.lit(cutoff))


def cohort_filter(df: DataFrame, cutoff, key: str = "encounter_key") -> DataFrame:
    """Pushdown-friendly range filter for a cohort given by its cutoff."""
    if cutoff is None:
        return df.where(F.col(key).isNotNull())
    return df.where(F.col(key) <= F.lit(cutoff))


def row_numbers_by_key(df: DataFrame, key: str, name: str = "row_num",
                       partitions: int | None = None) -> DataFrame:
    """``key`` with its 1-based position in ascending order over all rows.

    Keys must be unique and non-NULL for positions to be well defined.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.select(key).repartitionByRange(parts, F.col(key)).sortWithinPartitions(key)
               .select(key, F.spark_partition_id().alias("_pid"),
                       F.monotonically_increasing_id().alias("_mid")))
    ordered = ordered.checkpoint(eager=True)
    base = (ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_mid").alias("_first")))
    offsets = base.select(
        "_pid", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    # One row per partition: its size is bounded by the partition count.
    return (ordered.join(F.broadcast(offsets), "_pid")
            .select(key, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).alias(name)))
