"""Measure jobs: read the warehouse, compute one measure, publish it.

Each job overwrites a Parquet result at its output path and registers an
external catalog table over it (checked before writing, refreshed after), so
a rerun replaces the result and the same session sees the new rows.  The
``*_job`` query functions publish under the session's warehouse directory and
return the published table.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.functions.arrays import array_count
from wardlens.operators.records import map_records
from wardlens.plans.common import coded_procedures_of, encounter_id, warehouse
from wardlens.plans.measures import los_calendar, los_elapsed, procedure_documents_from
from wardlens.sources.catalog import publish, results_root
from wardlens.sources.warehouse import Warehouse

RESULT_DATABASE = "wardlens_results"


def _target(spark: SparkSession, name: str, output_path: str | None,
            table_name: str | None) -> tuple[str, str]:
    return (output_path or f"{results_root(spark)}/{name}",
            table_name or f"{RESULT_DATABASE}.{name}")


def procedure_counts_from_documents(documents: DataFrame) -> DataFrame:
    """``encounter_id, procedure_count``: list size, 0 for a NULL list."""
    return documents.select("encounter_id",
                            array_count(F.col("procedures")).alias("procedure_count"))


def run_measure_job(measure: Callable[[Warehouse], DataFrame], source: Warehouse,
                    output_path: str, table_name: str) -> DataFrame:
    """Compute ``measure`` over the warehouse tables and publish it as a table.

    ``measure`` shapes its own input from the tables and returns one row per
    result; the job owns all I/O, so the same measure runs over Parquet
    folders, catalog databases or test rows.
    """
    return publish(measure(source), output_path, table_name)


def los_calendar_measure(source: Warehouse) -> DataFrame:
    return source.dim_encounter.transform(los_calendar)


def los_elapsed_measure(source: Warehouse) -> DataFrame:
    return source.dim_encounter.transform(los_elapsed)


def procedure_count_measure(source: Warehouse) -> DataFrame:
    docs = procedure_documents_from(source.dim_encounter, coded_procedures_of(source))
    return docs.transform(procedure_counts_from_documents)


def run_los_calendar_job(source: Warehouse, output_path: str, table_name: str) -> DataFrame:
    return run_measure_job(los_calendar_measure, source, output_path, table_name)


def run_los_elapsed_job(source: Warehouse, output_path: str, table_name: str) -> DataFrame:
    return run_measure_job(los_elapsed_measure, source, output_path, table_name)


def run_procedure_count_job(source: Warehouse, output_path: str, table_name: str) -> DataFrame:
    return run_measure_job(procedure_count_measure, source, output_path, table_name)


def los_calendar_job(spark: SparkSession, root: str, output_path: str | None = None,
                     table_name: str | None = None) -> DataFrame:
    """Calendar length of stay per encounter, published as a Parquet-backed table."""
    path, table = _target(spark, "los_calendar", output_path, table_name)
    return run_los_calendar_job(warehouse(spark, root), path, table)


def los_elapsed_job(spark: SparkSession, root: str, output_path: str | None = None,
                    table_name: str | None = None) -> DataFrame:
    """Elapsed-day length of stay per encounter, published as a Parquet-backed table."""
    path, table = _target(spark, "los_elapsed", output_path, table_name)
    return run_los_elapsed_job(warehouse(spark, root), path, table)


def procedure_count_job(spark: SparkSession, root: str, output_path: str | None = None,
                        table_name: str | None = None) -> DataFrame:
    """Procedure documents counted per encounter, published as a Parquet-backed table."""
    path, table = _target(spark, "procedure_count", output_path, table_name)
    return run_procedure_count_job(warehouse(spark, root), path, table)


# ------------------------------------------------- user-function variants

ENCOUNTER_RECORD = T.StructType([
    T.StructField("encounter_id", T.StringType()),
    T.StructField("admission_datetime", T.TimestampType()),
    T.StructField("discharge_datetime", T.TimestampType()),
])
LOS_RESULT = T.StructType([T.StructField("encounter_id", T.StringType()),
                           T.StructField("los", T.IntegerType())])
PROCEDURE_DOCUMENT = T.StructType([
    T.StructField("encounter_id", T.StringType()),
    T.StructField("procedures", T.ArrayType(T.StructType([
        T.StructField("code", T.StringType()), T.StructField("code_system", T.StringType())]))),
])
PROCEDURE_COUNT_RESULT = T.StructType([T.StructField("encounter_id", T.StringType()),
                                       T.StructField("procedure_count", T.IntegerType())])


def elapsed_los_record(rec: dict) -> dict:
    """Per-record elapsed length of stay: whole days, at least 1, 1 if an end is missing."""
    start, end = rec["admission_datetime"], rec["discharge_datetime"]
    if start is None or end is None:
        days = 1
    else:
        # Each end counts in whole milliseconds.
        start, end = (x.replace(microsecond=x.microsecond // 1000 * 1000) for x in (start, end))
        millis = (end - start) // dt.timedelta(milliseconds=1)
        whole = abs(millis) // 86_400_000
        days = max(1, whole if millis >= 0 else -whole)
    return {"encounter_id": rec["encounter_id"], "los": days}


def procedure_count_record(doc: dict) -> dict:
    """Per-document procedure count: list length, 0 for a missing list."""
    procs = doc["procedures"]
    return {"encounter_id": doc["encounter_id"], "procedure_count": 0 if procs is None else len(procs)}


def los_elapsed_by_record_function(spark: SparkSession, root: str,
                                   fn=elapsed_los_record) -> DataFrame:
    """Elapsed length of stay computed by a per-record Python function."""
    enc = warehouse(spark, root).dim_encounter
    records = enc.select(encounter_id(), F.col("admission_date").alias("admission_datetime"),
                         F.col("discharge_date").alias("discharge_datetime"))
    return map_records(records, fn, ENCOUNTER_RECORD, LOS_RESULT)


def procedure_count_by_document_function(spark: SparkSession, root: str,
                                         fn=procedure_count_record) -> DataFrame:
    """Procedure count computed by a Python function over each procedure document."""
    wh = warehouse(spark, root)
    docs = procedure_documents_from(wh.dim_encounter, coded_procedures_of(wh))
    return map_records(docs, fn, PROCEDURE_DOCUMENT, PROCEDURE_COUNT_RESULT)
