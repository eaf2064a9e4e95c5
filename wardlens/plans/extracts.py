"""Warehouse extracts: the four feed row sets for one cohort of encounters.

The cohort is the N smallest encounter keys.  It is found once as a key
cutoff and applied as a range filter, which reaches the Parquet scans of the
encounter and bridge tables; a semi join with the cohort keys then drops
bridge rows whose encounter does not exist.  The cohort key set is broadcast
only when N is small enough for its size to be bounded by the parameter.

Lookups are left joins: an unmatched or NULL key gives NULL fields and never
drops a row.  The admission type is reached through the admission source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.codes import GENDER_RECODE, recode_or_keep, setting_flag
from wardlens.functions.dates import format_date
from wardlens.functions.names import first_name, last_name
from wardlens.operators.cohort import (DEFAULT_COHORT_SIZE, cohort_filter, row_numbers_by_key,
                                       smallest_n_cutoff)
from wardlens.operators.lookups import lookup, semi_join
from wardlens.plans.common import coded_diagnoses, coded_procedures, encounter_id, warehouse
from wardlens.sources.warehouse import Warehouse

# Cohorts up to this many keys (8 bytes each) are broadcast to the bridge joins.
BROADCAST_COHORT_LIMIT = 2_000_000


class Cohort:
    """The N smallest encounter keys of a warehouse (``n`` None: all), as a cutoff plus a key set."""

    def __init__(self, wh: Warehouse, n: int | None = DEFAULT_COHORT_SIZE):
        self.wh = wh
        self.small = n is not None and n <= BROADCAST_COHORT_LIMIT
        self.cutoff = None if n is None else smallest_n_cutoff(wh.dim_encounter, "encounter_key", n)

    def encounters(self) -> DataFrame:
        return cohort_filter(self.wh.dim_encounter, self.cutoff)

    def keys(self) -> DataFrame:
        keys = self.encounters().select("encounter_key")
        return F.broadcast(keys) if self.small else keys

    def restrict(self, bridge: DataFrame) -> DataFrame:
        """Bridge rows of cohort encounters (range filter, then semi join)."""
        return semi_join(cohort_filter(bridge, self.cutoff), self.keys(), "encounter_key")


def encounter_feed_rows(cohort: Cohort) -> DataFrame:
    wh = cohort.wh
    enc = cohort.encounters()
    source = lookup(wh.dim_admission_source, wh.dim_admission_type, "admission_type_key",
                    "admission_type_key", {"admission_type": "admission_type_code"})
    enc = lookup(enc, source, "admission_source_key", "admission_source_key",
                 {"admission_source": "admission_source_code", "admission_type": "admission_type"})
    enc = lookup(enc, wh.dim_discharge_disposition, "discharge_disposition_key",
                 "discharge_disposition_key", {"discharge_disposition": "disposition_code"})
    drg = wh.dim_drg
    enc = lookup(enc, drg, "ms_drg_key", "drg_key", {"msdrg": "drg_code"})
    enc = lookup(enc, drg, "apr_drg_key", "drg_key", {"aprdrg": "drg_code"})
    return enc.select(
        encounter_id(), F.col("patient_key").cast("string").alias("patient_id"),
        format_date(F.col("admission_date")).alias("admission_datetime"),
        format_date(F.col("discharge_date")).alias("discharge_datetime"),
        setting_flag(F.col("source_product")).alias("inpatient_outpatient_flag"),
        "admission_source", "admission_type", "discharge_disposition", "msdrg", "aprdrg")


def _patient_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("patient_key").cast("string").alias("patient_id"),
        first_name(F.col("patient_name")).alias("first_name"),
        last_name(F.col("patient_name")).alias("last_name"),
        format_date(F.col("date_of_birth")).alias("dateof_birth"),
        recode_or_keep(F.col("gender"), GENDER_RECODE).alias("gender"))


def patient_feed_rows(cohort: Cohort, distinct: bool = False) -> DataFrame:
    """Patients of cohort encounters: once per encounter, or once each if ``distinct``."""
    wh = cohort.wh
    enc = cohort.encounters().select("patient_key").where(F.col("patient_key").isNotNull())
    # The cohort has at most n patient keys: broadcast them (within the same
    # bound as the cohort keys) so the patient table is filtered where it is
    # read instead of being shuffled to meet the cohort.
    keys = F.broadcast(enc) if cohort.small else enc
    patients = semi_join(wh.dim_patient, keys, "patient_key")
    joined = patients if distinct else enc.join(patients, "patient_key", "inner")
    return _patient_columns(joined)


def diagnosis_feed_rows(cohort: Cohort) -> DataFrame:
    wh = cohort.wh
    rows = coded_diagnoses(cohort.restrict(wh.rel_encounter_diagnosis), wh.dim_diagnosis,
                           wh.dim_code_system, wh.dim_poa)
    return rows.select(encounter_id(), "code", "code_system", "sequence", "present_on_admission")


def procedure_feed_rows(cohort: Cohort) -> DataFrame:
    wh = cohort.wh
    rows = coded_procedures(cohort.restrict(wh.rel_encounter_procedure), wh.dim_procedure,
                            wh.dim_code_system)
    return rows.select(encounter_id(), "code", "code_system", "sequence")


# ---------------------------------------------------------------- queries

def first_n_cohort(spark: SparkSession, root: str, n: int = DEFAULT_COHORT_SIZE) -> DataFrame:
    """The ``n`` smallest encounter keys, shared by all four feeds."""
    return Cohort(warehouse(spark, root), n).encounters().select("encounter_key")


def cohort_row_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every encounter key with its 1-based position in ascending key order."""
    enc = warehouse(spark, root).dim_encounter.where(F.col("encounter_key").isNotNull())
    return row_numbers_by_key(enc, "encounter_key", "row_num")


def extract_encounters(spark: SparkSession, root: str, n: int = DEFAULT_COHORT_SIZE) -> DataFrame:
    """Encounter feed rows: ids, dates, setting flag and five looked-up codes."""
    return encounter_feed_rows(Cohort(warehouse(spark, root), n))


def extract_patients(spark: SparkSession, root: str, n: int = DEFAULT_COHORT_SIZE) -> DataFrame:
    """Patient feed rows, one per cohort encounter with a known patient."""
    return patient_feed_rows(Cohort(warehouse(spark, root), n))


def extract_patients_distinct(spark: SparkSession, root: str,
                              n: int = DEFAULT_COHORT_SIZE) -> DataFrame:
    """Patient feed rows, each cohort patient once."""
    return patient_feed_rows(Cohort(warehouse(spark, root), n), distinct=True)


def extract_diagnoses(spark: SparkSession, root: str, n: int = DEFAULT_COHORT_SIZE) -> DataFrame:
    """Diagnosis feed rows of cohort encounters; repeated rows stay."""
    return diagnosis_feed_rows(Cohort(warehouse(spark, root), n))


def extract_procedures(spark: SparkSession, root: str, n: int = DEFAULT_COHORT_SIZE) -> DataFrame:
    """Procedure feed rows of cohort encounters; repeated rows stay."""
    return procedure_feed_rows(Cohort(warehouse(spark, root), n))
