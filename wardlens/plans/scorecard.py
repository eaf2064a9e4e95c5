"""Several measures per encounter, computed together.

Procedure counts (all systems and ICD only) come from one aggregate over the
procedure bridge, diagnosis-based values from one aggregate over the
diagnosis bridge.  Both aggregates are hash-partitioned on the encounter key,
so joining them to the encounters needs no further shuffle of their side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.codes import (ICD_PREFIXES, LIVEBORN_CODES, POA_BANDS, POA_BAND_REST,
                                      band, pair_in, setting_flag, starts_with_any)
from wardlens.functions.dates import utc_date
from wardlens.functions.stay import los_calendar_days, los_elapsed_days
from wardlens.operators.lookups import lookup
from wardlens.plans.common import coded_diagnoses, coded_procedures, encounter_id, warehouse
from wardlens.sources.warehouse import Warehouse

# Default code set of the code-set flag: liveborn codes, single and twin births.
DEFAULT_FLAG_CODES: tuple[tuple[str, str], ...] = (
    ("ICD-9-CM", "V3000"), ("ICD-9-CM", "V3001"), ("ICD-10-CM", "Z3800"), ("ICD-10-CM", "Z3801"))

MEASURE_NAMES = ("los_calendar", "los_elapsed", "procedure_count", "icd_procedure_count",
                 "liveborn")


# Code sets resolving to at most this many diagnosis keys become an IN filter.
KEY_FILTER_LIMIT = 10_000


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str,
                   limit: int = KEY_FILTER_LIMIT) -> DataFrame:
    """Rows whose ``key`` is among ``keys``.

    A key set of at most ``limit`` values (checked by fetching at most
    ``limit + 1``) becomes an ``IN`` filter that reaches the Parquet scan and
    needs no shuffle of ``rows``; a larger set is joined instead.
    """
    found = [r[0] for r in keys.select(key).distinct().limit(limit + 1).collect()]
    if len(found) <= limit:
        return rows.where(F.col(key).isin(found)) if found else rows.limit(0)
    return rows.join(keys.select(key), key, "left_semi")


def code_set_keys(spark: SparkSession, wh: Warehouse,
                  codes: Iterable[tuple[str, str]]) -> DataFrame:
    """Diagnosis keys whose (code_system, code) is exactly in ``codes``."""
    wanted = spark.createDataFrame(list(dict.fromkeys(codes)), "code_system string, code string")
    dims = lookup(wh.dim_diagnosis.select("diagnosis_key", "code", "code_system_key"),
                  wh.dim_code_system, "code_system_key", "code_system_key",
                  {"code_system": "code_system_desc"})
    return dims.join(wanted, ["code_system", "code"], "left_semi").select("diagnosis_key")


def procedure_tallies(wh: Warehouse) -> DataFrame:
    """Per encounter key: all procedure rows and ICD-9/ICD-10 rows."""
    coded = coded_procedures(wh.rel_encounter_procedure, wh.dim_procedure, wh.dim_code_system)
    return coded.groupBy("encounter_key").agg(
        F.count(F.lit(1)).alias("procedure_count"),
        F.count(F.when(starts_with_any(F.col("code_system"), ICD_PREFIXES), 1)).alias(
            "icd_procedure_count"))


def liveborn_tallies(wh: Warehouse, codes: Iterable[tuple[str, str]] = LIVEBORN_CODES) -> DataFrame:
    """Per encounter key: number of sequence-1 rows carrying a liveborn code.

    The code pairs are first resolved to their diagnosis keys, so the bridge
    scan keeps only rows with those keys (see ``rows_with_keys``).
    """
    keys = code_set_keys(wh.spark, wh, codes)
    primary = wh.rel_encounter_diagnosis.where(F.col("diagnosis_sequence") == 1)
    return (rows_with_keys(primary, keys, "diagnosis_key").groupBy("encounter_key")
            .agg(F.count(F.lit(1)).alias("liveborn_rows")))


def scorecard_of(wh: Warehouse) -> DataFrame:
    enc = wh.dim_encounter.select("encounter_key", "patient_key", "source_product",
                                  "admission_date", "discharge_date")
    joined = (enc.join(procedure_tallies(wh), "encounter_key", "left")
              .join(liveborn_tallies(wh), "encounter_key", "left"))
    return joined.select(
        encounter_id(), F.col("patient_key").cast("string").alias("patient_id"),
        setting_flag(F.col("source_product")).alias("setting"),
        los_calendar_days(F.col("admission_date"), F.col("discharge_date")).alias("los_calendar"),
        los_elapsed_days(F.col("admission_date"), F.col("discharge_date")).alias("los_elapsed"),
        F.coalesce("procedure_count", F.lit(0)).cast("int").alias("procedure_count"),
        F.coalesce("icd_procedure_count", F.lit(0)).cast("int").alias("icd_procedure_count"),
        F.coalesce(F.col("liveborn_rows") > 0, F.lit(False)).alias("has_liveborn_diagnosis"))


def measure_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """All encounter measures side by side, with patient and setting."""
    return scorecard_of(warehouse(spark, root))


def encounter_measure_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One row per encounter and named measure: the scorecard unpivoted."""
    card = scorecard_of(warehouse(spark, root)).select(
        "encounter_id", "los_calendar", "los_elapsed", "procedure_count", "icd_procedure_count",
        F.col("has_liveborn_diagnosis").cast("int").alias("liveborn"))
    return card.unpivot("encounter_id", list(MEASURE_NAMES), "measure", "value").select(
        "encounter_id", "measure", F.col("value").cast("int").alias("value"))


def poa_share_band(spark: SparkSession, root: str, present_code: str = "Y") -> DataFrame:
    """Per encounter: diagnoses, share present on admission, and its band."""
    wh = warehouse(spark, root)
    rows = lookup(wh.rel_encounter_diagnosis.select("encounter_key", "poa_key"), wh.dim_poa,
                  "poa_key", "poa_key", {"poa_code": "poa_code"})
    tallies = rows.groupBy("encounter_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("poa_code") == F.lit(present_code), 1)).alias("y"))
    joined = wh.dim_encounter.select("encounter_key").join(tallies, "encounter_key", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    pct = F.when(n > 0, F.lit(100.0) * F.col("y") / n)
    return joined.select(encounter_id(), n.cast("int").alias("n_diagnoses"),
                         pct.alias("poa_pct")).withColumn(
        "band", band(F.col("poa_pct"), POA_BANDS, POA_BAND_REST))


def diagnosis_flag_by_code_set(spark: SparkSession, root: str,
                               codes: Iterable[tuple[str, str]] = DEFAULT_FLAG_CODES,
                               primary_only: bool = False) -> DataFrame:
    """Flag encounters with any diagnosis in a code set, and count the matching rows.

    The code set is resolved against the diagnosis dimension first, so the
    bridge table is filtered by the few matching diagnosis keys rather than
    by looking up and comparing text on every row.
    """
    wh = warehouse(spark, root)
    keys = code_set_keys(spark, wh, codes)
    bridge = wh.rel_encounter_diagnosis
    if primary_only:
        bridge = bridge.where(F.col("diagnosis_sequence") == 1)
    hits = (rows_with_keys(bridge, keys, "diagnosis_key").groupBy("encounter_key")
            .agg(F.count(F.lit(1)).alias("matches")))
    joined = wh.dim_encounter.select("encounter_key").join(hits, "encounter_key", "left")
    m = F.coalesce(F.col("matches"), F.lit(0))
    return joined.select(encounter_id(), (m > 0).alias("flagged"), m.cast("int").alias("matches"))


def primary_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Per encounter: the smallest primary (code, code_system) and the number of primary rows."""
    wh = warehouse(spark, root)
    coded = coded_diagnoses(wh.rel_encounter_diagnosis.where(F.col("diagnosis_sequence") == 1),
                            wh.dim_diagnosis, wh.dim_code_system)
    per = coded.groupBy("encounter_key").agg(
        F.min(F.struct("code", "code_system")).alias("p"), F.count(F.lit(1)).alias("n"))
    joined = wh.dim_encounter.select("encounter_key").join(per, "encounter_key", "left")
    return joined.select(encounter_id(), F.col("p.code").alias("primary_code"),
                         F.col("p.code_system").alias("primary_code_system"),
                         F.coalesce("n", F.lit(0)).cast("int").alias("primary_count"))


def encounter_distinct_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (code_system, code) pairs of each encounter's matched diagnoses."""
    wh = warehouse(spark, root)
    matched = wh.rel_encounter_diagnosis.select("encounter_key", "diagnosis_key").join(
        wh.dim_diagnosis.select("diagnosis_key", "code", "code_system_key"), "diagnosis_key")
    matched = lookup(matched, wh.dim_code_system, "code_system_key", "code_system_key",
                     {"code_system": "code_system_desc"})
    # collect_set drops repeats inside each map task's partial buffer, so one
    # shuffle by encounter suffices.
    grouped = matched.groupBy("encounter_key").agg(
        F.sort_array(F.collect_set(F.struct("code_system", "code"))).alias("codes"))
    return (grouped.join(wh.dim_encounter.select("encounter_key"), "encounter_key", "left_semi")
            .select(encounter_id(), "codes", F.array_size("codes").cast("int").alias("n_codes")))


def newborn_without_liveborn_code(spark: SparkSession, root: str,
                                  codes: Iterable[tuple[str, str]] = LIVEBORN_CODES) -> DataFrame:
    """Encounters admitted on the patient's birth date that lack the liveborn primary code."""
    wh = warehouse(spark, root)
    births = (wh.dim_encounter.select("encounter_key", "patient_key", "admission_date")
              .join(wh.dim_patient.select("patient_key", "date_of_birth"), "patient_key")
              .where(utc_date(F.col("admission_date")) == utc_date(F.col("date_of_birth"))))
    coded = coded_diagnoses(wh.rel_encounter_diagnosis.where(F.col("diagnosis_sequence") == 1),
                            wh.dim_diagnosis, wh.dim_code_system)
    per = coded.groupBy("encounter_key").agg(
        F.count(F.when(pair_in(F.col("code_system"), F.col("code"), tuple(codes)), 1)).alias("hits"),
        F.array_sort(F.collect_set("code")).alias("primary_codes"))
    joined = births.join(per, "encounter_key", "left")
    return (joined.where(F.coalesce(F.col("hits"), F.lit(0)) == 0)
            .select("encounter_key", "patient_key", "admission_date",
                    F.coalesce("primary_codes", F.array().cast("array<string>")).alias("primary_codes")))
