"""Feed exchange: export the cohort's four feeds, load feeds into catalog tables.

The export computes the cohort once (a key cutoff) and writes the encounter,
patient, diagnosis and procedure feeds from it.  The load reads each feed
strictly, keeps rejected lines in a quarantine table and replaces the
catalog tables ``encounters``, ``patients``, ``diagnoses`` and ``procedures``
of the target database, so a rerun replaces their data.

``feed_measures_publish`` runs the whole exchange and computes the encounter
measures from the loaded tables alone, as a team does that receives feeds but
has no access to the warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.codes import LIVEBORN_CODES, pair_in
from wardlens.operators.cohort import DEFAULT_COHORT_SIZE
from wardlens.operators.nesting import count_children
from wardlens.plans.common import warehouse
from wardlens.plans.extracts import (Cohort, diagnosis_feed_rows, encounter_feed_rows,
                                     patient_feed_rows, procedure_feed_rows)
from wardlens.plans.measures import los_calendar
from wardlens.sources.catalog import publish, results_root
from wardlens.sources.feeds import FEEDS, feed_sink, feed_source
from wardlens.sources.warehouse import Warehouse

FEED_DATABASE = "wardlens_feeds"
MEASURE_DATABASE = "wardlens_feed_measures"
PUBLISHED_DATABASE = "wardlens_feed_publications"


def export_feeds(wh: Warehouse, feed_dir: str, n: int | None = DEFAULT_COHORT_SIZE,
                 distinct_patients: bool = False) -> dict[str, str]:
    """Write the four feeds of the ``n``-encounter cohort (None: all encounters) below ``feed_dir``."""
    cohort = Cohort(wh, n)
    rows = {
        "encounters": encounter_feed_rows(cohort),
        "patients": patient_feed_rows(cohort, distinct=distinct_patients),
        "diagnoses": diagnosis_feed_rows(cohort),
        "procedures": procedure_feed_rows(cohort),
    }
    paths = {}
    for feed, df in rows.items():
        paths[feed] = f"{feed_dir.rstrip('/')}/{feed}"
        feed_sink(df, feed, paths[feed])
    return paths


def load_feeds(spark: SparkSession, feed_dir: str, database: str,
               table_root: str | None = None) -> DataFrame:
    """Load the four feeds into ``database`` and return loaded and rejected line counts.

    Each feed becomes an external Parquet table at ``<table_root>/<feed>`` and
    its rejected lines a ``<feed>_rejected`` table; a rerun overwrites the files
    and refreshes the tables, in this session or a new one.
    """
    root = (table_root or f"{results_root(spark)}/{database}").rstrip("/")
    summaries = []
    for feed in FEEDS:
        loaded, rejected = feed_source(spark, feed, f"{feed_dir.rstrip('/')}/{feed}")
        good = publish(loaded, f"{root}/{feed}", f"{database}.{feed}")
        bad = publish(rejected, f"{root}/{feed}_rejected", f"{database}.{feed}_rejected")
        lines = (good.select(F.lit(True).alias("ok"))
                 .unionByName(bad.select(F.lit(False).alias("ok"))))
        summaries.append(lines.agg(
            F.lit(feed).alias("table_name"),
            F.count(F.when(F.col("ok"), 1)).alias("loaded_rows"),
            F.count(F.when(~F.col("ok"), 1)).alias("rejected_rows")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def new_feed_dir(spark: SparkSession) -> str:
    """A folder of its own for each run, so that runs at the same time don't touch each other's files."""
    return f"{results_root(spark)}/feeds-{uuid.uuid4().hex}"


def warehouse_feed_export(spark: SparkSession, root: str, feed_dir: str | None = None,
                          n: int = DEFAULT_COHORT_SIZE) -> DataFrame:
    """Write the four cohort feeds and return each feed's data-row count."""
    feed_dir = feed_dir or new_feed_dir(spark)
    paths = export_feeds(warehouse(spark, root), feed_dir, n)
    counts = [spark.read.options(sep="|", header="true").csv(p).agg(
        F.lit(feed).alias("feed"), F.count(F.lit(1)).alias("row_count")) for feed, p in paths.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def feed_table_load(spark: SparkSession, root: str | None, feed_dir: str | None = None,
                    database: str = FEED_DATABASE, n: int | None = DEFAULT_COHORT_SIZE) -> DataFrame:
    """Export the cohort feeds from the warehouse, then load them into catalog tables.

    Without a warehouse (``root`` None), the feeds that ``feed_dir`` holds already are loaded.
    """
    if root is None and feed_dir is None:
        raise ValueError("give a warehouse to export from, or a folder that holds feeds")
    feed_dir = feed_dir or new_feed_dir(spark)
    if root is not None:
        export_feeds(warehouse(spark, root), feed_dir, n)
    return load_feeds(spark, feed_dir, database)


def feed_encounters(spark: SparkSession, database: str) -> DataFrame:
    """The loaded encounter feed table in the shape the measure builders read."""
    enc = spark.table(f"{database}.encounters")
    return enc.select(F.col("encounter_id").alias("encounter_key"),
                      F.col("patient_id").alias("patient_key"),
                      F.col("admission_datetime").alias("admission_date"),
                      F.col("discharge_datetime").alias("discharge_date"))


def feed_procedures(spark: SparkSession, database: str) -> DataFrame:
    """Loaded procedure feed rows as coded child rows keyed by encounter."""
    return spark.table(f"{database}.procedures").select(
        F.col("encounter_id").alias("encounter_key"), "code", "code_system", "sequence")


def feed_diagnoses(spark: SparkSession, database: str) -> DataFrame:
    """Loaded diagnosis feed rows as coded child rows keyed by encounter."""
    return spark.table(f"{database}.diagnoses").select(
        F.col("encounter_id").alias("encounter_key"), "code", "code_system", "sequence",
        "present_on_admission")


def feed_los_calendar(spark: SparkSession, root: str, feed_dir: str | None = None,
                      database: str = MEASURE_DATABASE, n: int = DEFAULT_COHORT_SIZE) -> DataFrame:
    """Calendar length of stay computed from the loaded encounter feed table.

    Runs the whole exchange: cohort feeds are exported from the warehouse,
    loaded into catalog tables, and the measure is computed over those tables.
    Feed dates carry no time of day, so the result equals the warehouse
    measure of the cohort's encounters.
    """
    feed_table_load(spark, root, feed_dir, database, n)
    return los_calendar(feed_encounters(spark, database))


def feed_measures(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Encounter measures by name, each with encounter_id and its value, from loaded feed tables alone."""
    encounters = feed_encounters(spark, database)
    ids = encounters.select("encounter_key")
    counts = count_children(feed_procedures(spark, database), "encounter_key", "rows")
    primary = feed_diagnoses(spark, database).where(
        (F.col("sequence") == 1) & pair_in(F.col("code_system"), F.col("code"), LIVEBORN_CODES))
    liveborn = count_children(primary, "encounter_key", "rows")
    key = F.col("encounter_key").alias("encounter_id")
    return {
        "los": los_calendar(encounters),
        "procedure_count": ids.join(counts, "encounter_key", "left").select(
            key, F.coalesce("rows", F.lit(0)).cast("int").alias("procedure_count")),
        "has_liveborn_diagnosis": ids.join(liveborn, "encounter_key", "left").select(
            key, F.col("rows").isNotNull().alias("has_liveborn_diagnosis")),
    }


def feed_measures_publish(spark: SparkSession, root: str | None, feed_dir: str | None = None,
                          database: str = PUBLISHED_DATABASE, location: str | None = None,
                          n: int | None = None) -> DataFrame:
    """Exchange the warehouse as feeds, load them, and publish every encounter's measures from the loaded tables.

    ``n`` limits the exchange to the encounters with the smallest keys.  Each measure becomes
    Parquet below ``location`` under an external table of its own, ``<database>.measure_<name>``;
    a rerun replaces it.  Returns the published measures side by side, one row per encounter.
    Without a warehouse (``root`` None), the feeds that ``feed_dir`` holds already are loaded.
    """
    feed_table_load(spark, root, feed_dir, database, n)
    location = (location or f"{results_root(spark)}/{database}/measures").rstrip("/")
    published = [publish(measure, f"{location}/{name}", f"{database}.measure_{name}")
                 for name, measure in feed_measures(spark, database).items()]
    rows = published[0]
    for measure in published[1:]:
        rows = rows.unionByName(measure, allowMissingColumns=True)
    # One shuffle brings the measures of an encounter together; two joins would take more.
    return rows.groupBy("encounter_id").agg(*[F.max(name).alias(name) for name in rows.columns[1:]])
