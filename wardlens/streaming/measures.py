"""Streaming jobs over warehouse tables whose loads arrive as files.

* ``run_los_stream``: calendar length of stay per arriving encounter, appended
  to a Parquet folder (file sink, exactly once); can stop after a number of
  batches and resume from its checkpoint.
* ``run_procedure_count_stream``: running row count per encounter key kept in
  the state store, each batch's changed counts upserted into a keyed table.
* ``run_admissions_per_day``: admissions per UTC day with a 30-day event-time
  watermark; late rows are dropped, changed day counts upserted.
* ``run_liveborn_stream``: the liveborn flag, switched from false to true as
  matching diagnosis rows arrive (stream-static join with the code tables).
* ``run_procedure_documents_stream``: each encounter's list of procedures, which
  gains elements as rows arrive; a batch that is replayed adds none twice.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.codes import LIVEBORN_CODES, pair_in
from wardlens.functions.dates import utc_date
from wardlens.operators.merge import (KEY_RANGE, Buckets, OnceMerger, key_range, path_exists, read_merged, stored_rows,
                                      upsert)
from wardlens.operators.nesting import collect_structs
from wardlens.plans.common import coded_diagnoses, coded_procedures, encounter_id
from wardlens.plans.measures import PROCEDURE_FIELDS, los_calendar
from wardlens.sources.warehouse import TABLE_SCHEMAS, Warehouse


# Encounters per bucket of stored documents: some 100 MB with a few procedures each.
DOCUMENT_RANGE = KEY_RANGE // 8


def table_stream(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A warehouse table folder read as a stream of arriving files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _one_batch(query) -> None:
    """Let a query started with a long processing-time trigger run its first
    micro-batch, then stop it while it waits for the next trigger."""
    while query.isActive and not query.recentProgress:
        time.sleep(0.1)
    if query.exception():
        raise query.exception()
    query.stop()


def run_los_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                   max_files_per_trigger: int | None = None,
                   stop_after_batches: int | None = None) -> DataFrame:
    """Append each arriving encounter's calendar length of stay to ``output``.

    With ``stop_after_batches`` the query is started that many times and
    processes one micro-batch per start (a stop and restart from the same
    checkpoint each time); otherwise it processes everything available.
    """
    def start(**trigger):
        stream = table_stream(spark, source, "dim_encounter", max_files_per_trigger)
        return (los_calendar(stream).writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", checkpoint).trigger(**trigger).start(output))

    if stop_after_batches is None:
        start(availableNow=True).awaitTermination()
    else:
        for _ in range(stop_after_batches):
            _one_batch(start(processingTime="1 day"))
    return spark.read.parquet(output)


def run_procedure_count_stream(spark: SparkSession, source: str, table_path: str,
                               checkpoint: str, buckets: Buckets = key_range(KEY_RANGE),
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running procedure rows per encounter key; late rows are counted too."""
    stream = table_stream(spark, source, "rel_encounter_procedure", max_files_per_trigger)
    counts = stream.groupBy("encounter_key").agg(F.count(F.lit(1)).alias("procedure_rows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table_path, "encounter_key", buckets)

    (counts.writeStream.outputMode("update").foreachBatch(write)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
     .awaitTermination())
    return read_merged(spark, table_path).select("encounter_key", "procedure_rows")


def run_admissions_per_day(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                           late_days: int = 30, buckets: int = 16,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Admissions per UTC day; rows more than ``late_days`` behind the watermark are dropped."""
    stream = table_stream(spark, source, "dim_encounter", max_files_per_trigger)
    per_day = (stream.where(F.col("admission_date").isNotNull())
               .withWatermark("admission_date", f"{late_days} days")
               .groupBy(F.window("admission_date", "1 day"))
               .agg(F.count(F.lit(1)).alias("admissions"))
               .select(utc_date(F.col("window.start")).alias("day"), "admissions"))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, table_path, "day", buckets)

    (per_day.writeStream.outputMode("update").foreachBatch(write)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
     .awaitTermination())
    return read_merged(spark, table_path).select("day", "admissions")


def run_liveborn_stream(spark: SparkSession, source: str, codes_from: Warehouse, table_path: str,
                        checkpoint: str, buckets: Buckets = key_range(KEY_RANGE),
                        codes: Iterable[tuple[str, str]] = LIVEBORN_CODES,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Liveborn flag per encounter, turned true as matching primary diagnoses arrive.

    The result table starts with every encounter of ``codes_from`` flagged
    false (if it does not exist yet); each batch upserts the encounters it
    flags.  Flags never go back to false, so replaying a batch is harmless.
    """
    encounters = codes_from.dim_encounter.select(
        "encounter_key", encounter_id(), F.col("admission_date").alias("admission_datetime"))
    if not path_exists(spark, table_path):
        upsert(encounters.select("encounter_id", "admission_datetime",
                                 F.lit(False).alias("has_liveborn_diagnosis")),
               table_path, "encounter_id", buckets, initialize=True)
    stream = table_stream(spark, source, "rel_encounter_diagnosis", max_files_per_trigger)
    coded = coded_diagnoses(stream.where(F.col("diagnosis_sequence") == 1),
                            codes_from.dim_diagnosis, codes_from.dim_code_system)
    hits = coded.where(pair_in(F.col("code_system"), F.col("code"), tuple(codes))).select(
        "encounter_key")

    def write(batch: DataFrame, batch_id: int) -> None:
        found = batch.select(encounter_id()).distinct().persist()
        flagged = (stored_rows(spark, table_path, found, "encounter_id", buckets)
                   .join(found, "encounter_id", "left_semi")
                   .select("encounter_id", "admission_datetime",
                           F.lit(True).alias("has_liveborn_diagnosis")))
        upsert(flagged, table_path, "encounter_id", buckets)
        found.unpersist()

    (hits.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return read_merged(spark, table_path).select("encounter_id", "admission_datetime",
                                                 "has_liveborn_diagnosis")


def run_procedure_documents_stream(spark: SparkSession, source: str, codes_from: Warehouse, table_path: str,
                                   checkpoint: str, buckets: Buckets = key_range(DOCUMENT_RANGE),
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """One document per encounter with the list of its procedures, kept current as procedure rows arrive.

    The result table starts with a NULL list for every encounter of ``codes_from`` (if it does not
    exist yet).  Each batch adds its rows to the sorted lists, late, repeated and reloaded ones
    included; rows of unknown encounters are left out.  Merged buckets are stored before they replace
    the old ones, so a batch that stops half-way is neither lost nor added twice after a restart.
    """
    element = "array<struct<code: string, code_system: string>>"
    if not path_exists(spark, f"{table_path}/_SUCCESS"):
        upsert(codes_from.dim_encounter.select(encounter_id(), F.lit(None).cast(element).alias("procedures")),
               table_path, "encounter_id", buckets, initialize=True)

    def append(documents: DataFrame, rows: DataFrame) -> DataFrame:
        new = collect_structs(rows, "encounter_id", PROCEDURE_FIELDS, "new")
        both = F.sort_array(F.concat(F.coalesce("procedures", F.array().cast(element)), "new"))
        return documents.join(new, "encounter_id", "left").select(
            "encounter_id", F.coalesce(both, "procedures").alias("procedures"))

    stream = table_stream(spark, source, "rel_encounter_procedure", max_files_per_trigger)
    coded = coded_procedures(stream, codes_from.dim_procedure, codes_from.dim_code_system)
    (coded.select(encounter_id(), *PROCEDURE_FIELDS).writeStream
     .foreachBatch(OnceMerger(table_path, "encounter_id", buckets, append))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return read_merged(spark, table_path).select("encounter_id", "procedures")
