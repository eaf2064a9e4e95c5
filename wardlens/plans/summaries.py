"""Summaries of the warehouse: code frequencies, monthly and per-DRG figures.

Aggregates combine rows map-side before the shuffle, so a code that holds a
large share of all rows costs one partial row per task.  Distinct counts are
written as two aggregation levels (first per group and encounter, then per
group), which Spark runs as ordinary partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.codes import INPATIENT, setting_flag
from wardlens.functions.dates import age_at, month_start, utc_year
from wardlens.functions.stay import los_calendar_days, los_elapsed_days
from wardlens.operators.lookups import lookup
from wardlens.plans.common import coded_diagnoses, coded_procedures, warehouse
from wardlens.plans.scorecard import liveborn_tallies


def code_frequency(coded: DataFrame) -> DataFrame:
    """Rows and distinct encounters per (code_system, code), NULLs forming groups."""
    per_encounter = (coded.groupBy("code_system", "code", "encounter_key")
                     .agg(F.count(F.lit(1)).alias("n")))
    return (per_encounter.groupBy("code_system", "code")
            .agg(F.sum("n").cast("long").alias("n_rows"),
                 F.count("encounter_key").cast("long").alias("n_encounters")))


def diagnosis_code_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each diagnosis code is recorded, in rows and distinct encounters."""
    wh = warehouse(spark, root)
    return code_frequency(coded_diagnoses(wh.rel_encounter_diagnosis, wh.dim_diagnosis,
                                          wh.dim_code_system))


def procedure_code_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each procedure code is recorded, in rows and distinct encounters."""
    wh = warehouse(spark, root)
    return code_frequency(coded_procedures(wh.rel_encounter_procedure, wh.dim_procedure,
                                           wh.dim_code_system))


def approx_top_diagnosis_codes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most recorded diagnosis (code_system, code) pairs with row counts.

    Rows are counted per diagnosis key first (at most one row per key and
    task leaves the map side), keys are then swapped for their pairs and
    summed, so the counts are exact; only the top ``k`` are returned.
    """
    wh = warehouse(spark, root)
    per_key = (wh.rel_encounter_diagnosis.groupBy("diagnosis_key")
               .agg(F.count(F.lit(1)).alias("n")))
    keyed = lookup(per_key, wh.dim_diagnosis, "diagnosis_key", "diagnosis_key",
                   {"code": "code", "_cs": "code_system_key"})
    keyed = lookup(keyed, wh.dim_code_system, "_cs", "code_system_key",
                   {"code_system": "code_system_desc"})
    pairs = keyed.groupBy("code_system", "code").agg(F.sum("n").cast("long").alias("rows_estimate"))
    return (pairs.orderBy(F.col("rows_estimate").desc(), F.col("code_system").asc_nulls_first(),
                          F.col("code").asc_nulls_first())
            .limit(k))


def disposition_by_admission_source(spark: SparkSession, root: str) -> DataFrame:
    """Encounter counts per (admission source code, discharge disposition code)."""
    wh = warehouse(spark, root)
    enc = wh.dim_encounter.select("admission_source_key", "discharge_disposition_key")
    per_keys = (enc.groupBy("admission_source_key", "discharge_disposition_key")
                .agg(F.count(F.lit(1)).alias("n")))
    per_keys = lookup(per_keys, wh.dim_admission_source, "admission_source_key",
                      "admission_source_key", {"admission_source": "admission_source_code"})
    per_keys = lookup(per_keys, wh.dim_discharge_disposition, "discharge_disposition_key",
                      "discharge_disposition_key", {"discharge_disposition": "disposition_code"})
    return (per_keys.groupBy("admission_source", "discharge_disposition")
            .agg(F.sum("n").cast("long").alias("encounters")))


def top_primary_diagnoses_by_year(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent primary diagnosis codes per admission year."""
    wh = warehouse(spark, root)
    primary = wh.rel_encounter_diagnosis.where(F.col("diagnosis_sequence") == 1).select(
        "encounter_key", "diagnosis_key")
    coded = lookup(primary, wh.dim_diagnosis.where(F.col("code").isNotNull()), "diagnosis_key",
                   "diagnosis_key", {"code": "code", "_cs": "code_system_key"}).where(
        F.col("code").isNotNull())
    coded = lookup(coded, wh.dim_code_system, "_cs", "code_system_key",
                   {"code_system": "code_system_desc"})
    enc = wh.dim_encounter.where(F.col("admission_date").isNotNull()).select(
        "encounter_key", utc_year(F.col("admission_date")).alias("year"))
    per = (coded.join(enc, "encounter_key").select("year", "code_system", "code", "encounter_key")
           .distinct().groupBy("year", "code_system", "code")
           .agg(F.count(F.lit(1)).alias("encounters")))
    w = Window.partitionBy("year").orderBy(F.col("encounters").desc(),
                                           F.col("code_system").asc_nulls_first(),
                                           F.col("code").asc_nulls_first())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int").alias("rank"), "code_system", "code",
                    "encounters"))


def inpatient_ms_drg_stays(spark: SparkSession, root: str) -> DataFrame:
    """Inpatient stays with their MS-DRG code (NULL if none) and calendar stay length."""
    wh = warehouse(spark, root)
    stays = wh.dim_encounter.where(F.col("source_product") == F.lit(INPATIENT))
    stays = lookup(stays, wh.dim_drg, "ms_drg_key", "drg_key", {"msdrg": "drg_code"})
    return stays.select("msdrg", los_calendar_days(F.col("admission_date"),
                                                   F.col("discharge_date")).alias("los"))


def los_by_ms_drg(spark: SparkSession, root: str) -> DataFrame:
    """Inpatient stays and calendar length of stay per MS-DRG code."""
    return (inpatient_ms_drg_stays(spark, root).groupBy("msdrg")
            .agg(F.count(F.lit(1)).alias("stays"), F.avg("los").alias("mean_los"),
                 F.max("los").cast("int").alias("max_los"),
                 F.sum("los").cast("long").alias("total_los")))


def approx_los_quantiles_by_ms_drg(spark: SparkSession, root: str,
                                   accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 90th-percentile calendar stay per MS-DRG (exact counts).

    ``percentile_approx`` keeps a fixed-size summary per DRG; at accuracy 1,000
    a returned value's rank is within 0.1 % of the requested one, and small
    groups are summarised exactly.
    """
    q = F.percentile_approx("los", [0.5, 0.9], accuracy)
    return (inpatient_ms_drg_stays(spark, root).groupBy("msdrg")
            .agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
            .select("msdrg", "stays", F.col("q")[0].cast("int").alias("p50_los"),
                    F.col("q")[1].cast("int").alias("p90_los")))


def monthly_admissions_by_setting(spark: SparkSession, root: str) -> DataFrame:
    """Admissions per UTC month and care setting, with mean elapsed length of stay."""
    enc = warehouse(spark, root).dim_encounter.where(F.col("admission_date").isNotNull())
    return (enc.select(month_start(F.col("admission_date")).alias("month"),
                       setting_flag(F.col("source_product")).alias("setting"),
                       los_elapsed_days(F.col("admission_date"), F.col("discharge_date")).alias("los"))
            .groupBy("month", "setting")
            .agg(F.count(F.lit(1)).alias("admissions"), F.avg("los").alias("mean_los")))


def approx_distinct_patients_by_month(spark: SparkSession, root: str, registers: int = 14) -> DataFrame:
    """Approximate distinct patients admitted per UTC month.

    Each month keeps a sketch of 2^``registers`` registers, exact for small
    counts and within about 1 % for large ones.
    """
    enc = warehouse(spark, root).dim_encounter.where(
        F.col("admission_date").isNotNull() & F.col("patient_key").isNotNull())
    sketch = F.hll_sketch_agg("patient_key", F.lit(registers))
    return (enc.groupBy(month_start(F.col("admission_date")).alias("month"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("patients_estimate")))


def liveborn_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Liveborn encounters per UTC admission month."""
    wh = warehouse(spark, root)
    flagged = wh.dim_encounter.where(F.col("admission_date").isNotNull()).join(
        liveborn_tallies(wh), "encounter_key", "left_semi")
    return (flagged.groupBy(month_start(F.col("admission_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("births")))


def encounters_by_age_band_gender(spark: SparkSession, root: str) -> DataFrame:
    """Encounters and distinct patients per gender and ten-year age band at admission."""
    wh = warehouse(spark, root)
    joined = wh.dim_encounter.select("patient_key", "admission_date").join(
        wh.dim_patient.select("patient_key", "gender", "date_of_birth"), "patient_key")
    age = age_at(F.col("date_of_birth"), F.col("admission_date"))
    banded = joined.select("patient_key", "gender",
                           (F.floor(age / 10) * 10).cast("int").alias("age_band"))
    per_patient = banded.groupBy("gender", "age_band", "patient_key").agg(
        F.count(F.lit(1)).alias("n"))
    return per_patient.groupBy("gender", "age_band").agg(
        F.sum("n").cast("long").alias("encounters"), F.count(F.lit(1)).alias("patients"))
