"""Per-encounter clinical measures and the documents they are computed from.

* length of stay, calendar and elapsed (column expressions, no shuffle);
* procedure and diagnosis documents: one nested list per encounter;
* procedure counts (all systems, and ICD-9/ICD-10 only);
* the liveborn primary-diagnosis flag and its demographic restriction.

Counts are computed by counting rows per encounter, never by building a list
to take its size, except where the job is defined over the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.arrays import array_any, array_keep
from wardlens.functions.codes import ICD_PREFIXES, LIVEBORN_CODES, pair_in, starts_with_any
from wardlens.functions.dates import age_at
from wardlens.functions.stay import los_calendar_days, los_elapsed_days
from wardlens.operators.nesting import collect_structs, count_children, nest_children
from wardlens.plans.common import (coded_diagnoses, coded_diagnoses_of, coded_procedures_of,
                                   encounter_id, warehouse)

PROCEDURE_FIELDS = ("code", "code_system")
DIAGNOSIS_FIELDS = ("code", "code_system", "sequence", "present_on_admission")
DIAGNOSIS_ORDER = ("sequence", "code", "code_system", "present_on_admission")


# ---------------------------------------------------------------- builders

def los_calendar(encounters: DataFrame) -> DataFrame:
    """``encounter_id, los``: UTC calendar dates crossed, at least 1."""
    return encounters.select(
        encounter_id(), los_calendar_days(F.col("admission_date"), F.col("discharge_date")).alias("los"))


# The calendar measure as SQL expression text, for tools that take expressions.
LOS_CALENDAR_EXPRS = (
    "CAST(encounter_key AS STRING) AS encounter_id",
    "CAST(greatest(1, coalesce(datediff("
    "date_from_unix_date(CAST((unix_micros(discharge_date) - pmod(unix_micros(discharge_date), 86400000000)) div 86400000000 AS INT)), "
    "date_from_unix_date(CAST((unix_micros(admission_date) - pmod(unix_micros(admission_date), 86400000000)) div 86400000000 AS INT))), 1)) AS INT) AS los",
)


def los_calendar_expr(encounters: DataFrame) -> DataFrame:
    """The calendar measure written with ``selectExpr``; equal to ``los_calendar``."""
    return encounters.selectExpr(*LOS_CALENDAR_EXPRS)


def los_elapsed(encounters: DataFrame) -> DataFrame:
    """``encounter_id, los``: complete 24-hour periods, at least 1."""
    return encounters.select(
        encounter_id(), los_elapsed_days(F.col("admission_date"), F.col("discharge_date")).alias("los"))


def procedure_documents_from(encounters: DataFrame, procedures: DataFrame) -> DataFrame:
    """``encounter_id, procedures``: the encounter's coded procedures, NULL if none."""
    grouped = collect_structs(procedures, "encounter_key", PROCEDURE_FIELDS, "procedures")
    return (nest_children(encounters.select("encounter_key"), grouped, "encounter_key")
            .select(encounter_id(), "procedures"))


def diagnosis_documents_from(encounters: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """``encounter_id, admission_datetime, diagnoses`` sorted by sequence, NULL if none."""
    fields = [f for f in DIAGNOSIS_FIELDS if f in diagnoses.columns]
    order = [f for f in DIAGNOSIS_ORDER if f in diagnoses.columns]
    grouped = collect_structs(diagnoses, "encounter_key", fields, "diagnoses", sort_by=order)
    return (nest_children(encounters.select("encounter_key", "admission_date"), grouped,
                          "encounter_key")
            .select(encounter_id(), F.col("admission_date").alias("admission_datetime"),
                    "diagnoses"))


def liveborn_from_documents(documents: DataFrame,
                            codes: Iterable[tuple[str, str]] = LIVEBORN_CODES) -> DataFrame:
    """Flag documents whose sequence-1 diagnosis is one of ``codes``; never NULL."""
    codes = tuple(codes)
    flag = array_any(F.col("diagnoses"), lambda d: (d["sequence"] == 1)
                     & pair_in(d["code_system"], d["code"], codes))
    return documents.select("encounter_id", "admission_datetime",
                            flag.alias("has_liveborn_diagnosis"))


def counts_per_encounter(encounters: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    """Attach a per-encounter count to every encounter, 0 when absent."""
    return (nest_children(encounters.select("encounter_key"), counts, "encounter_key")
            .select(encounter_id(), F.coalesce(F.col(name), F.lit(0)).cast("int").alias(name)))


def icd_procedure_counts_from(encounters: DataFrame, procedures: DataFrame,
                              prefixes: Sequence[str] = ICD_PREFIXES) -> DataFrame:
    """``encounter_id, procedure_count`` of ICD procedures; 0 rather than NULL."""
    counts = count_children(procedures, "encounter_key", "procedure_count",
                            where=starts_with_any(F.col("code_system"), prefixes))
    return counts_per_encounter(encounters, counts, "procedure_count")


def patients_in_demographic(encounters: DataFrame, patients: DataFrame, gender: str,
                            ages: tuple[int, int]) -> DataFrame:
    """Encounters of patients with ``gender`` (exact) and age at admission within ``ages``.

    A semi join: a patient row listed several times never multiplies encounters.
    """
    pts = (patients.where(F.col("gender") == F.lit(gender))
           .where(F.col("date_of_birth").isNotNull())
           .select(F.col("patient_key").alias("_pk"), "date_of_birth"))
    age = age_at(F.col("date_of_birth"), F.col("admission_date"))
    cond = (encounters["patient_key"] == pts["_pk"]) & age.between(ages[0], ages[1])
    return encounters.where(F.col("admission_date").isNotNull()).join(pts, cond, "left_semi")


# ---------------------------------------------------------------- queries

def procedure_documents(spark: SparkSession, root: str) -> DataFrame:
    """One document per encounter listing its procedures as (code, code_system)."""
    wh = warehouse(spark, root)
    return procedure_documents_from(wh.dim_encounter, coded_procedures_of(wh))


def diagnosis_documents(spark: SparkSession, root: str) -> DataFrame:
    """One document per encounter with admission time and its ordered diagnoses."""
    wh = warehouse(spark, root)
    return diagnosis_documents_from(wh.dim_encounter, coded_diagnoses_of(wh, with_poa=True))


def icd10_diagnosis_documents(spark: SparkSession, root: str,
                              code_system: str = "ICD-10-CM") -> DataFrame:
    """Diagnosis documents keeping only elements of exactly ``code_system``."""
    docs = diagnosis_documents(spark, root)
    return docs.select("encounter_id", "admission_datetime",
                       array_keep(F.col("diagnoses"),
                                  lambda d: d["code_system"] == F.lit(code_system)).alias("diagnoses"))


def primary_diagnoses_of(wh) -> DataFrame:
    """Coded sequence-1 diagnosis rows.

    The liveborn flag looks only at sequence-1 elements; Spark cannot push
    that predicate through the nesting, so it is applied before it, keeping
    every document to its few primary rows.
    """
    return coded_diagnoses(wh.rel_encounter_diagnosis.where(F.col("diagnosis_sequence") == 1),
                           wh.dim_diagnosis, wh.dim_code_system)


def liveborn_diagnosis(spark: SparkSession, root: str,
                       codes: Iterable[tuple[str, str]] = LIVEBORN_CODES) -> DataFrame:
    """Liveborn primary-diagnosis flag per encounter, over the (primary) diagnosis documents."""
    wh = warehouse(spark, root)
    docs = diagnosis_documents_from(wh.dim_encounter, primary_diagnoses_of(wh))
    return liveborn_from_documents(docs, codes)


def liveborn_female_18_30(spark: SparkSession, root: str, gender: str = "F",
                          ages: tuple[int, int] = (18, 30),
                          codes: Iterable[tuple[str, str]] = LIVEBORN_CODES) -> DataFrame:
    """The liveborn flag for encounters of one gender and age band; the flag stays a column."""
    wh = warehouse(spark, root)
    subset = patients_in_demographic(wh.dim_encounter, wh.dim_patient, gender, ages)
    docs = diagnosis_documents_from(subset, primary_diagnoses_of(wh))
    return liveborn_from_documents(docs, codes)


def icd_procedure_count(spark: SparkSession, root: str) -> DataFrame:
    """ICD-9/ICD-10 procedures per encounter, every encounter, 0 when none."""
    wh = warehouse(spark, root)
    return icd_procedure_counts_from(wh.dim_encounter, coded_procedures_of(wh))


def icd_procedure_count_top100(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """The ``limit`` encounters with most ICD procedures (count desc, then key)."""
    wh = warehouse(spark, root)
    counts = count_children(coded_procedures_of(wh), "encounter_key", "procedure_count",
                            where=starts_with_any(F.col("code_system")))
    ranked = (nest_children(wh.dim_encounter.select("encounter_key"), counts, "encounter_key")
              .select("encounter_key",
                      F.coalesce("procedure_count", F.lit(0)).cast("int").alias("procedure_count")))
    return (ranked.orderBy(F.col("procedure_count").desc(), F.col("encounter_key").asc())
            .limit(limit).select(encounter_id(), "procedure_count"))


ICD_PROCEDURE_COUNT_TOP_SQL = """
SELECT CAST(e.encounter_key AS STRING) AS encounter_id,
       CAST(COALESCE(c.n, 0) AS INT) AS procedure_count
FROM {dim_encounter} e
LEFT JOIN (
  SELECT b.encounter_key, COUNT(*) AS n
  FROM {rel_encounter_procedure} b
  JOIN {dim_procedure} p ON b.procedure_key = p.procedure_key
  JOIN {dim_code_system} s ON p.code_system_key = s.code_system_key
  WHERE s.code_system_desc LIKE 'ICD-9%' OR s.code_system_desc LIKE 'ICD-10%'
  GROUP BY b.encounter_key) c
ON e.encounter_key = c.encounter_key
ORDER BY COALESCE(c.n, 0) DESC, e.encounter_key ASC
LIMIT {limit}
"""


def icd_procedure_count_top100_sql(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """The same top list written as one Spark SQL statement over the warehouse views."""
    wh = warehouse(spark, root)
    tables = {n: wh.table(n) for n in ("dim_encounter", "rel_encounter_procedure",
                                       "dim_procedure", "dim_code_system")}
    return spark.sql(ICD_PROCEDURE_COUNT_TOP_SQL, limit=int(limit), **tables)
