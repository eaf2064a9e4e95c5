"""Incremental maintenance of result tables as new warehouse loads arrive.

Loads are slices of a table by ``loaded_at``; each is merged into a stored
result without recomputing history (see ``wardlens.operators.merge``).
Result tables are bucketed by ranges of the encounter key: new encounters
get new keys, so a load rewrites the newest ranges plus the few older ranges
its late rows touch, not the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dates import utc_instant
from wardlens.operators.merge import KEY_RANGE, Buckets, add_counts, key_range, read_merged, upsert
from wardlens.plans.common import warehouse
from wardlens.plans.jobs import RESULT_DATABASE
from wardlens.plans.measures import los_calendar
from wardlens.sources.catalog import publish, results_root


def load_slices(df: DataFrame, cuts: Sequence[str], column: str = "loaded_at") -> list[DataFrame]:
    """Split rows into consecutive ``loaded_at`` slices at the UTC instants ``cuts``."""
    bounds = [None] + [utc_instant(c) for c in cuts] + [None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(column) >= lo)
        if hi is not None:
            cond = cond & (F.col(column) < hi)
        out.append(df.where(cond))
    return out


def los_incremental_merge(spark: SparkSession, root: str, path: str | None = None,
                          cut: str = "2020-01-01", buckets: Buckets = key_range(KEY_RANGE)) -> DataFrame:
    """Calendar length of stay kept current by upserting each encounter load by id.

    Load 1 (rows loaded before ``cut``) starts the table; load 2 (the rest) is
    merged by ``encounter_id``, and merged once more to show a rerun changes nothing.
    """
    path = path or f"{results_root(spark)}/los_incremental"
    first, second = load_slices(warehouse(spark, root).dim_encounter, [cut])
    upsert(los_calendar(first), path, "encounter_id", buckets, initialize=True)
    upsert(los_calendar(second), path, "encounter_id", buckets)
    upsert(los_calendar(second), path, "encounter_id", buckets)
    return read_merged(spark, path).select("encounter_id", "los")


def procedure_count_incremental_merge(spark: SparkSession, root: str, path: str | None = None,
                                      cuts: Sequence[str] = ("2018-01-01", "2021-01-01", "2024-01-01"),
                                      buckets: Buckets = key_range(KEY_RANGE)) -> DataFrame:
    """Per-encounter procedure row counts, adding each load's counts to the stored table.

    Loads are applied in order, then the second load is applied again: it is
    recognised as applied and adds nothing.
    """
    path = path or f"{results_root(spark)}/procedure_rows_incremental"
    loads = load_slices(warehouse(spark, root).rel_encounter_procedure, cuts)
    for i, load in enumerate(loads, start=1):
        counts = load.groupBy("encounter_key").agg(F.count(F.lit(1)).alias("procedure_rows"))
        add_counts(counts, path, "encounter_key", "procedure_rows", i, buckets, initialize=(i == 1))
    counts = loads[1].groupBy("encounter_key").agg(F.count(F.lit(1)).alias("procedure_rows"))
    add_counts(counts, path, "encounter_key", "procedure_rows", 2, buckets)
    return read_merged(spark, path).where(F.col("procedure_rows") > 0).select(
        "encounter_key", "procedure_rows")


def reload_dedupe(bridge: DataFrame) -> DataFrame:
    """Collapse copies (equal in every column but ``loaded_at``) into one row each."""
    keys = ["encounter_key", "diagnosis_key", "diagnosis_sequence", "poa_key"]
    return bridge.groupBy(*keys).agg(F.min("loaded_at").alias("first_loaded_at"),
                                     F.count(F.lit(1)).alias("copies"))


def diagnosis_reload_dedupe(spark: SparkSession, root: str, output_path: str | None = None,
                            table_name: str | None = None) -> DataFrame:
    """Clean diagnosis rows (one per copy group, first load time kept), published as a table."""
    path = output_path or f"{results_root(spark)}/diagnosis_clean"
    table = table_name or f"{RESULT_DATABASE}.diagnosis_clean"
    return publish(reload_dedupe(warehouse(spark, root).rel_encounter_diagnosis), path, table)
