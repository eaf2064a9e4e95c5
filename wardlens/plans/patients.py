"""Patient-level queries: name split, age, preview, duplicates and encounter history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dates import age_at
from wardlens.functions.names import first_name, last_name, normalise_name_part
from wardlens.plans.common import warehouse


def split_patient_names(spark: SparkSession, root: str) -> DataFrame:
    """Every patient's name split into last and first name, as the patient feed does."""
    pts = warehouse(spark, root).dim_patient
    return pts.select("patient_key", last_name(F.col("patient_name")).alias("last_name"),
                      first_name(F.col("patient_name")).alias("first_name"))


def age_at_admission(spark: SparkSession, root: str) -> DataFrame:
    """Age in completed years at admission for encounters with a known patient."""
    wh = warehouse(spark, root)
    joined = wh.dim_encounter.select("encounter_key", "patient_key", "admission_date").join(
        wh.dim_patient.select("patient_key", "date_of_birth"), "patient_key")
    return joined.select("encounter_key",
                         age_at(F.col("date_of_birth"), F.col("admission_date")).alias("age"))


def patient_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Any ``n`` patients with id, split name and birth date (a quick look, not a report)."""
    pts = warehouse(spark, root).dim_patient
    return pts.limit(n).select(
        F.col("patient_key").cast("string").alias("patient_id"),
        first_name(F.col("patient_name")).alias("first_name"),
        last_name(F.col("patient_name")).alias("last_name"),
        F.col("date_of_birth").alias("dateof_birth"))


def duplicate_patient_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Patients sharing a normalised (last, first) name and birth date with another patient.

    Group size and smallest key come from an aggregate (combined map-side, so a
    large group is never gathered in one place) joined back to the members.
    """
    pts = warehouse(spark, root).dim_patient.where(F.col("date_of_birth").isNotNull())
    keyed = pts.select(
        "patient_key", "date_of_birth",
        normalise_name_part(last_name(F.col("patient_name"))).alias("n_last"),
        normalise_name_part(first_name(F.col("patient_name"))).alias("n_first"),
    ).where((F.col("n_last") != "") | (F.col("n_first") != ""))
    group_cols = ["n_last", "n_first", "date_of_birth"]
    groups = (keyed.groupBy(*group_cols)
              .agg(F.min("patient_key").alias("group_key"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return keyed.join(groups, group_cols).select(
        "patient_key", "group_key", F.col("group_size").cast("int").alias("group_size"))


def patient_encounter_history(spark: SparkSession, root: str) -> DataFrame:
    """One document per patient listing their encounters in admission order."""
    wh = warehouse(spark, root)
    enc = wh.dim_encounter.where(F.col("patient_key").isNotNull())
    grouped = enc.groupBy("patient_key").agg(
        F.sort_array(F.collect_list(F.struct("admission_date", "encounter_key", "discharge_date")))
        .alias("_sorted"))
    docs = grouped.join(wh.dim_patient.select("patient_key"), "patient_key", "left_semi")
    encounters = F.transform(F.col("_sorted"), lambda e: F.struct(
        e["encounter_key"].alias("encounter_key"), e["admission_date"].alias("admission_date"),
        e["discharge_date"].alias("discharge_date")))
    return docs.select("patient_key", F.array_size("_sorted").cast("int").alias("n_encounters"),
                       encounters.alias("encounters"))
