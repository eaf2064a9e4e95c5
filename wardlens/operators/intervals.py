"""Time-interval logic per patient, split by time buckets to spread hot patients.

A patient may own a large share of all rows, so none of these operators puts
one patient's whole history into one window partition:

* ``next_start_within`` (readmissions) partitions by (patient, bucket of the
  horizon's width); an admission is copied into its own bucket and the one
  before, so every candidate of a discharge is in the discharge's group.
* ``chain_episodes`` (episodes of care) is a two-level prefix scan: a running
  maximum within (patient, bucket) groups, plus a carry from earlier buckets
  computed on a per-bucket summary with one row per patient and bucket.
* ``overlapping_pairs`` puts each interval into buckets about as long as itself,
  two at most, and looks up every start in the buckets of each such length.

Times are epoch microseconds (BIGINT).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def _bucket(t, width):
    return F.call_function("div", t - F.pmod(t, F.lit(width)), F.lit(width)).cast("long")


def next_start_within(intervals: DataFrame, group: str, key: str, start: str, end: str,
                      horizon: int, keep: Sequence[str] = ()) -> DataFrame:
    """For each interval, the first other interval of its group starting in (end, end + horizon].

    Returns ``key, next_key`` (NULL when there is none) and the interval's own
    columns named in ``keep``.  Candidates are ordered by start, then smallest key.
    """
    base = intervals.select(F.col(group).alias("g"), F.col(key).alias("k"),
                            F.col(start).alias("s"), F.col(end).alias("e"),
                            *(F.col(name).alias(f"keep_{name}") for name in keep))
    starts = base.select("g", "k", F.col("s").alias("t"), F.lit(0).alias("kind"),
                         F.explode(F.array(_bucket(F.col("s"), horizon),
                                           _bucket(F.col("s"), horizon) - 1)).alias("b"))
    probes = base.select("g", "k", F.col("e").alias("t"), F.lit(1).alias("kind"),
                         _bucket(F.col("e"), horizon).alias("b"), *(f"keep_{name}" for name in keep))
    events = starts.unionByName(probes, allowMissingColumns=True)
    # Descending order: the frame "all preceding rows" is everything after the
    # row in ascending (t, kind, k) order; starts at the same instant as an
    # end sort before it, so they do not count as after it.
    after = (Window.partitionBy("g", "b").orderBy(F.col("t").desc(), F.col("kind").desc(),
                                                  F.col("k").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    is_start = F.col("kind") == 0
    events = events.withColumn("nxt", F.last(F.when(is_start, F.struct(
        F.col("t").alias("t"), F.col("k").alias("k"))), ignorenulls=True).over(after))
    events = events.withColumn("cand", F.last(F.when(is_start, F.struct(
        F.col("t").alias("t"), F.col("k").alias("k"), F.col("nxt").alias("nxt"))),
        ignorenulls=True).over(after))
    probes = events.where(F.col("kind") == 1)
    chosen = F.when(F.col("cand.k") == F.col("k"), F.col("cand.nxt")).otherwise(
        F.struct(F.col("cand.t").alias("t"), F.col("cand.k").alias("k")))
    probes = probes.select("k", "t", chosen.alias("c"), *(F.col(f"keep_{name}").alias(name) for name in keep))
    hit = F.col("c.t").isNotNull() & (F.col("c.t") <= F.col("t") + F.lit(horizon))
    return probes.select(F.col("k").alias(key), F.when(hit, F.col("c.k")).alias("next_key"), *keep)


def chain_episodes(intervals: DataFrame, group: str, key: str, start: str, end: str,
                   gap: int, bucket_width: int = 30 * DAY_MICROS) -> DataFrame:
    """Chain a group's intervals into episodes.

    Intervals are ordered by (start, key); one starts a new episode unless its
    start is at most ``gap`` after the latest end of all earlier intervals.
    Returns ``key, group, episode_key, episode_seq`` where ``episode_key`` is the
    key of the episode's first interval and ``episode_seq`` the 1-based position.
    """
    rows = intervals.select(F.col(group).alias("g"), F.col(key).alias("k"),
                            F.col(start).alias("s"), F.col(end).alias("e"))
    rows = rows.withColumn("b", _bucket(F.col("s"), bucket_width))
    in_order = ["s", "k"]

    # Level 1: per bucket, the latest end and the row count; carried forward.
    per_bucket = rows.groupBy("g", "b").agg(F.max("e").alias("bmax"), F.count(F.lit(1)).alias("bn"))
    earlier = Window.partitionBy("g").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        "g", "b", F.max("bmax").over(earlier).alias("carry_end"),
        F.coalesce(F.sum("bn").over(earlier), F.lit(0)).alias("rows_before"))

    # Level 2: within the bucket, the running latest end and the new-episode flag.
    local = Window.partitionBy("g", "b").orderBy(*in_order)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.join(per_bucket, ["g", "b"])
    prev_end = F.greatest(F.col("carry_end"), F.max("e").over(before))
    rows = rows.withColumn("prev_end", prev_end)
    rows = rows.withColumn("is_new", F.col("prev_end").isNull()
                           | (F.col("s") > F.col("prev_end") + F.lit(gap)))
    rows = rows.withColumn("pos", F.col("rows_before") + F.row_number().over(local))
    rows = rows.withColumn("local_start", F.last(F.when(F.col("is_new"), F.struct(
        F.col("k").alias("k"), F.col("pos").alias("pos"))), ignorenulls=True).over(upto))
    # The in-bucket results feed both the carry of episode starts and the
    # output; checkpointing them (to the shared checkpoint folder) computes the
    # windows once and cuts the lineage a lost executor would replay.
    rows = rows.checkpoint(eager=True)

    # Episode starts that carry over bucket boundaries: the last start of each
    # earlier bucket, carried forward per group.
    last_start = (rows.where(F.col("is_new")).groupBy("g", "b")
                  .agg(F.max_by(F.struct(F.col("k").alias("k"), F.col("pos").alias("pos")),
                                 F.struct(*in_order)).alias("bstart")))
    all_buckets = per_bucket.select("g", "b").join(last_start, ["g", "b"], "left")
    all_buckets = all_buckets.select("g", "b", F.last("bstart", ignorenulls=True).over(
        earlier).alias("carry_start"))
    rows = rows.join(all_buckets, ["g", "b"])
    startv = F.coalesce(F.col("local_start"), F.col("carry_start"))
    return rows.select(F.col("k").alias(key), F.col("g").alias(group),
                       startv["k"].alias("episode_key"),
                       (F.col("pos") - startv["pos"] + 1).cast("int").alias("episode_seq"))


def overlapping_pairs(intervals: DataFrame, group: str, key: str, start: str, end: str,
                      bucket_width: int = 7 * DAY_MICROS) -> DataFrame:
    """Pairs of intervals of one group that overlap (touching ends do not).

    Returns ``group, first_key, second_key, overlap`` with ``first_key <
    second_key`` and ``overlap`` the shared length in microseconds.  Buckets
    double in width from level to level; an interval is listed on the first
    level whose buckets are as long as itself, so in two of them at most.  Each
    start is looked up once on every level that its group has, which finds a
    pair once: in the bucket of the earlier interval where the later one begins.
    """
    base = intervals.select(F.col(group).alias("g"), F.col(key).alias("k"),
                            F.col(start).alias("s"), F.col(end).alias("e"))
    level = F.greatest(F.lit(0), F.ceil(F.log2((F.col("e") - F.col("s")) / F.lit(bucket_width))).cast("int"))
    width = (F.lit(bucket_width) * F.pow(F.lit(2), F.col("level"))).cast("long")
    levelled = base.withColumn("level", level)
    cover = levelled.select("g", "level", F.col("k").alias("ak"), F.col("s").alias("as_"), F.col("e").alias("ae"),
                            F.explode(F.sequence(_bucket(F.col("s"), width), _bucket(F.col("e"), width))).alias("b"))
    probe = (base.join(levelled.select("g", "level").distinct(), "g")
             .select("g", "level", F.col("k").alias("bk"), F.col("s").alias("bs"), F.col("e").alias("be"),
                     _bucket(F.col("s"), width).alias("b")))
    earlier = (F.col("as_") < F.col("bs")) | ((F.col("as_") == F.col("bs")) & (F.col("ak") < F.col("bk")))
    overlaps = (F.col("as_") < F.col("be")) & (F.col("bs") < F.col("ae"))
    return cover.join(probe, ["g", "level", "b"]).where(earlier & overlaps).select(
        F.col("g").alias(group), F.least("ak", "bk").alias("first_key"), F.greatest("ak", "bk").alias("second_key"),
        (F.least("ae", "be") - F.greatest("as_", "bs")).alias("overlap"))
