"""Stay-to-stay relations of one patient: readmissions, episodes of care, overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.codes import INPATIENT
from wardlens.functions.stay import los_calendar_days
from wardlens.operators.intervals import (DAY_MICROS, chain_episodes, next_start_within,
                                          overlapping_pairs)
from wardlens.operators.lookups import lookup
from wardlens.plans.common import warehouse


def inpatient_stays(spark: SparkSession, root: str) -> DataFrame:
    """Inpatient stays with a patient and both ends, as epoch microseconds."""
    enc = warehouse(spark, root).dim_encounter
    return enc.where((F.col("source_product") == F.lit(INPATIENT)) & F.col("patient_key").isNotNull()
                     & F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull()
                     ).select("encounter_key", "patient_key",
                              F.unix_micros("admission_date").alias("a"),
                              F.unix_micros("discharge_date").alias("d"), "ms_drg_key")


def readmission_flags(stays: DataFrame, days: int, *keep: str) -> DataFrame:
    """Per stay whether, and as which encounter, the patient was admitted again within ``days`` of discharge."""
    nxt = next_start_within(stays, "patient_key", "encounter_key", "a", "d", days * DAY_MICROS, keep)
    return nxt.select("encounter_key", *keep, F.col("next_key").isNotNull().alias("readmitted"),
                      F.col("next_key").alias("next_encounter_key"))


def readmissions_30day(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Inpatient stays followed by another inpatient admission within ``days`` of discharge."""
    return readmission_flags(inpatient_stays(spark, root), days, "patient_key")


def care_episodes(spark: SparkSession, root: str, gap_hours: int = 24) -> DataFrame:
    """Each patient's back-to-back encounters grouped into episodes of care."""
    enc = warehouse(spark, root).dim_encounter.where(
        F.col("patient_key").isNotNull() & F.col("admission_date").isNotNull())
    a = F.unix_micros("admission_date")
    end = F.greatest(a, F.coalesce(F.unix_micros("discharge_date"), a))
    rows = enc.select("encounter_key", "patient_key", a.alias("a"), end.alias("e"))
    out = chain_episodes(rows, "patient_key", "encounter_key", "a", "e",
                         gap_hours * 3_600_000_000)
    return out.select("encounter_key", "patient_key", "episode_key", "episode_seq")


def overlapping_stays(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of one patient's inpatient stays whose time spans overlap, with shared hours."""
    stays = inpatient_stays(spark, root).where(F.col("d") >= F.col("a"))
    pairs = overlapping_pairs(stays, "patient_key", "encounter_key", "a", "d")
    return pairs.select("patient_key", "first_key", "second_key",
                        (F.col("overlap") / F.lit(3_600_000_000.0)).alias("overlap_hours"))


def readmission_rate_by_ms_drg(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """30-day readmission rate of inpatient index stays per MS-DRG code (NULL group included)."""
    flags = readmission_flags(inpatient_stays(spark, root), days, "ms_drg_key")
    return (lookup(flags, warehouse(spark, root).dim_drg, "ms_drg_key", "drg_key", {"msdrg": "drg_code"}).groupBy("msdrg")
            .agg(F.count(F.lit(1)).alias("index_stays"),
                 F.count(F.when(F.col("readmitted"), 1)).alias("readmitted"))
            .withColumn("readmission_rate", F.col("readmitted") / F.col("index_stays")))


def episode_length_of_stay(spark: SparkSession, root: str, gap_hours: int = 24) -> DataFrame:
    """Per episode of care: its encounters, first admission, latest end and calendar days."""
    enc = warehouse(spark, root).dim_encounter.where(
        F.col("patient_key").isNotNull() & F.col("admission_date").isNotNull())
    ends = enc.select("encounter_key", "admission_date",
                      F.greatest(F.col("admission_date"),
                                 F.coalesce(F.col("discharge_date"), F.col("admission_date"))).alias("end"))
    episodes = care_episodes(spark, root, gap_hours).join(ends, "encounter_key")
    per = episodes.groupBy("episode_key", "patient_key").agg(
        F.count(F.lit(1)).cast("int").alias("encounters"),
        F.min("admission_date").alias("episode_start"), F.max("end").alias("episode_end"))
    return per.withColumn("calendar_days",
                          los_calendar_days(F.col("episode_start"), F.col("episode_end")))


def inpatient_midnight_census(spark: SparkSession, root: str) -> DataFrame:
    """Inpatients in the hospital at each UTC midnight, for every day of the stays' span.

    A stay is counted at midnight D when admission <= D 00:00 < discharge.
    Each stay contributes +1 on its first counted day and -1 on the day after
    its last; the per-day sums (one row per calendar day, however many stays)
    are accumulated in day order, so no stay is expanded into its days.
    """
    stays = inpatient_stays(spark, root).where(F.col("d") >= F.col("a"))
    day = F.lit(DAY_MICROS)

    def first_midnight_at_or_after(t):
        return F.ceil(t / day).cast("long")

    events = stays.select(F.explode(F.array(
        F.struct(first_midnight_at_or_after(F.col("a")).alias("day"), F.lit(1).alias("delta")),
        F.struct(first_midnight_at_or_after(F.col("d")).alias("day"), F.lit(-1).alias("delta")))
    ).alias("e")).select("e.day", "e.delta")
    per_day = events.groupBy("day").agg(F.sum("delta").alias("delta"))
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    census = (days.join(per_day, "day", "left")
              .withColumn("inpatients", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running)))
    return census.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("inpatients").cast("long").alias("inpatients"))
