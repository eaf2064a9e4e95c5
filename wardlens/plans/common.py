"""Shared pieces of the plans: coded child rows and identifier columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.lookups import lookup
from wardlens.sources.warehouse import Warehouse


def warehouse(spark: SparkSession, root: str | Warehouse) -> Warehouse:
    """The warehouse behind ``root``: a folder of Parquet tables, or a ready handle.

    Passing ``Warehouse(spark, database="wh")`` runs any query over catalog tables.
    """
    return root if isinstance(root, Warehouse) else Warehouse(spark, root=root)


def encounter_id(key: str = "encounter_key") -> Column:
    """Encounter identifier as decimal text."""
    return F.col(key).cast("string").alias("encounter_id")


def coded_procedures(bridge: DataFrame, dim_procedure: DataFrame,
                     dim_code_system: DataFrame) -> DataFrame:
    """Procedure bridge rows with ``code`` and ``code_system`` looked up (NULL if unmatched)."""
    rows = bridge.select("encounter_key", "procedure_key",
                         F.col("procedure_sequence").alias("sequence"))
    rows = lookup(rows, dim_procedure, "procedure_key", "procedure_key",
                  {"code": "code", "_cs_key": "code_system_key"})
    rows = lookup(rows, dim_code_system, "_cs_key", "code_system_key",
                  {"code_system": "code_system_desc"})
    return rows.drop("_cs_key")


def coded_diagnoses(bridge: DataFrame, dim_diagnosis: DataFrame, dim_code_system: DataFrame,
                    dim_poa: DataFrame | None = None) -> DataFrame:
    """Diagnosis bridge rows with code, code system and (optionally) POA code looked up."""
    cols = ["encounter_key", "diagnosis_key", F.col("diagnosis_sequence").alias("sequence")]
    if dim_poa is not None:
        cols.append("poa_key")
    rows = bridge.select(*cols)
    rows = lookup(rows, dim_diagnosis, "diagnosis_key", "diagnosis_key",
                  {"code": "code", "_cs_key": "code_system_key"})
    rows = lookup(rows, dim_code_system, "_cs_key", "code_system_key",
                  {"code_system": "code_system_desc"})
    rows = rows.drop("_cs_key")
    if dim_poa is not None:
        rows = lookup(rows, dim_poa, "poa_key", "poa_key",
                      {"present_on_admission": "poa_code"}).drop("poa_key")
    return rows


def coded_diagnoses_of(wh: Warehouse, with_poa: bool = False) -> DataFrame:
    return coded_diagnoses(wh.rel_encounter_diagnosis, wh.dim_diagnosis, wh.dim_code_system,
                           wh.dim_poa if with_poa else None)


def coded_procedures_of(wh: Warehouse) -> DataFrame:
    return coded_procedures(wh.rel_encounter_procedure, wh.dim_procedure, wh.dim_code_system)
