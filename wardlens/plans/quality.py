"""Data-quality checks of the warehouse: orphans, unmatched keys, repeats, anomalies.

Checks against a large table first reduce the fact side to its distinct keys
with per-key row counts (a partial aggregate that combines rows before the
shuffle, so a hot key costs one row per map task), and only then join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.dates import MICROS_PER_DAY, month_start, utc_instant
from wardlens.functions.names import name_issues
from wardlens.operators.lookups import anti_join
from wardlens.plans.common import coded_diagnoses, warehouse
from wardlens.plans.incremental import reload_dedupe
from wardlens.sources.warehouse import WAREHOUSE_TABLES, Warehouse

# Every key column that points to another table: (table, column, target table, target key).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("dim_encounter", "patient_key", "dim_patient", "patient_key"),
    ("dim_encounter", "admission_source_key", "dim_admission_source", "admission_source_key"),
    ("dim_encounter", "discharge_disposition_key", "dim_discharge_disposition",
     "discharge_disposition_key"),
    ("dim_encounter", "ms_drg_key", "dim_drg", "drg_key"),
    ("dim_encounter", "apr_drg_key", "dim_drg", "drg_key"),
    ("rel_encounter_diagnosis", "encounter_key", "dim_encounter", "encounter_key"),
    ("rel_encounter_diagnosis", "diagnosis_key", "dim_diagnosis", "diagnosis_key"),
    ("rel_encounter_diagnosis", "poa_key", "dim_poa", "poa_key"),
    ("rel_encounter_procedure", "encounter_key", "dim_encounter", "encounter_key"),
    ("rel_encounter_procedure", "procedure_key", "dim_procedure", "procedure_key"),
    ("dim_diagnosis", "code_system_key", "dim_code_system", "code_system_key"),
    ("dim_procedure", "code_system_key", "dim_code_system", "code_system_key"),
    ("dim_admission_source", "admission_type_key", "dim_admission_type", "admission_type_key"),
)


def reference_counts(wh: Warehouse, references=REFERENCES) -> DataFrame:
    """Per reference: rows, NULL values and values that match no target row.

    Each table is scanned once: its key columns are stacked into
    (reference, key) rows and counted per pair on the map side before the
    shuffle; the counts are then joined once with the union of the target key
    sets (distinct, so a repeated target key never doubles a count).
    """
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, _, _ in references:
        by_table.setdefault(table, []).append((f"{table}.{column}", column))
    stacked = None
    for table, cols in by_table.items():
        pairs = ", ".join(f"'{ref}', `{col}`" for ref, col in cols)
        part = wh.table(table).select(F.expr(f"stack({len(cols)}, {pairs}) AS (reference, k)"))
        stacked = part if stacked is None else stacked.unionByName(part)
    per_key = stacked.groupBy("reference", "k").agg(F.count(F.lit(1)).alias("n"))
    targets = None
    for table, column, target, target_key in references:
        part = wh.table(target).select(F.lit(f"{table}.{column}").alias("reference"),
                                       F.col(target_key).alias("k"))
        targets = part if targets is None else targets.unionByName(part)
    targets = targets.where(F.col("k").isNotNull()).distinct().withColumn("hit", F.lit(True))
    joined = per_key.join(targets, ["reference", "k"], "left")
    counts = joined.groupBy("reference").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("k").isNull(), F.col("n"))).alias("n_null"),
        F.sum(F.when(F.col("k").isNotNull() & F.col("hit").isNull(), F.col("n"))).alias("n_unmatched"))
    # Every reference gets a row, zeros included when its table is empty.
    names = wh.spark.createDataFrame([(f"{t}.{c}",) for t, c, _, _ in references], "reference string")
    return names.join(counts, "reference", "left").select(
        "reference", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                       for c in ("n_rows", "n_null", "n_unmatched")])


def unmatched_lookup_counts(spark: SparkSession, root: str) -> DataFrame:
    """For each reference column: rows, NULLs and values that match no target row."""
    return reference_counts(warehouse(spark, root))


def orphan_bridge_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bridge rows pointing to an encounter the warehouse does not have."""
    wh = warehouse(spark, root)
    encounters = wh.dim_encounter.select("encounter_key")
    out = None
    for source, bridge in (("diagnosis", wh.rel_encounter_diagnosis),
                           ("procedure", wh.rel_encounter_procedure)):
        per_key = bridge.groupBy("encounter_key").agg(F.count(F.lit(1)).alias("n_rows"))
        orphans = anti_join(per_key, encounters, "encounter_key").select(
            F.lit(source).alias("source"), "encounter_key", "n_rows")
        out = orphans if out is None else out.unionByName(orphans)
    return out


def duplicate_diagnosis_rows(spark: SparkSession, root: str) -> DataFrame:
    """Complete diagnosis rows (all columns, NULL equal to NULL) occurring more than once."""
    bridge = warehouse(spark, root).rel_encounter_diagnosis
    cols = bridge.columns
    return (bridge.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def stay_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Encounters with a missing end or a discharge before the admission, one row per issue."""
    enc = warehouse(spark, root).dim_encounter
    adm, dis = F.col("admission_date"), F.col("discharge_date")
    issues = F.array(
        F.when(adm.isNull(), F.lit("missing_admission")),
        F.when(dis.isNull(), F.lit("missing_discharge")),
        F.when(dis < adm, F.lit("discharge_before_admission")))
    return (enc.select("encounter_key", F.explode(F.filter(issues, lambda x: x.isNotNull()))
                       .alias("issue")))


def patient_name_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Patient names the last-name, first-name split cannot handle cleanly."""
    pts = warehouse(spark, root).dim_patient
    return pts.select("patient_key", F.explode(name_issues(F.col("patient_name"))).alias("issue"))


def icd_version_mismatch(spark: SparkSession, root: str,
                         cutover: str = "2015-10-01 00:00:00") -> DataFrame:
    """Encounters coded in the ICD diagnosis version that does not fit the admission date.

    Diagnosis rows are first counted per encounter and code system (at most
    two rows per encounter leave the map side), then joined to the encounters.
    """
    wh = warehouse(spark, root)
    coded = coded_diagnoses(wh.rel_encounter_diagnosis, wh.dim_diagnosis, wh.dim_code_system)
    per_system = (coded.where(F.col("code_system").isin("ICD-9-CM", "ICD-10-CM"))
                  .groupBy("encounter_key", "code_system").agg(F.count(F.lit(1)).alias("n")))
    enc = wh.dim_encounter.where(F.col("admission_date").isNotNull()).select(
        "encounter_key", "admission_date")
    after = F.col("admission_date") >= utc_instant(cutover)
    bad = ((F.col("code_system") == "ICD-9-CM") & after) | \
          ((F.col("code_system") == "ICD-10-CM") & ~after)
    return (per_system.join(enc, "encounter_key").where(bad)
            .groupBy("encounter_key", "admission_date")
            .agg(F.sum("n").cast("long").alias("n_mismatched")))


def primary_diagnosis_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Encounters without exactly one distinct primary diagnosis code."""
    wh = warehouse(spark, root)
    primary = (wh.rel_encounter_diagnosis.where(F.col("diagnosis_sequence") == 1)
               .groupBy("encounter_key")
               .agg(F.count(F.lit(1)).alias("n_primary_rows"),
                    F.count_distinct("diagnosis_key").alias("n_primary_codes")))
    return (wh.dim_encounter.select("encounter_key").join(primary, "encounter_key", "left")
            .select("encounter_key",
                    F.coalesce("n_primary_rows", F.lit(0)).cast("long").alias("n_primary_rows"),
                    F.coalesce("n_primary_codes", F.lit(0)).cast("long").alias("n_primary_codes"))
            .where(F.col("n_primary_codes") != 1))


def late_loaded_encounters(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Encounters loaded more than ``days`` days after they ended."""
    enc = warehouse(spark, root).dim_encounter
    ended = F.coalesce(F.col("discharge_date"), F.col("admission_date"))
    lag = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("ended_at"))
    return (enc.select("encounter_key", ended.alias("ended_at"), "loaded_at")
            .where(F.col("ended_at").isNotNull())
            .where(lag > F.lit(days * MICROS_PER_DAY))
            .select("encounter_key", "ended_at", "loaded_at",
                    F.call_function("div", lag, F.lit(MICROS_PER_DAY)).cast("int").alias("days_late")))


def patients_without_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Patients that no encounter refers to."""
    wh = warehouse(spark, root)
    # Distinct first: one patient may have a large share of all encounters.
    seen = wh.dim_encounter.select("patient_key").distinct()
    return anti_join(wh.dim_patient.select("patient_key"), seen, "patient_key")


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every warehouse table."""
    wh = warehouse(spark, root)
    out = None
    for name in WAREHOUSE_TABLES:
        part = wh.table(name).agg(F.lit(name).alias("table_name"),
                                  F.count(F.lit(1)).alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def encounters_per_patient(spark: SparkSession, root: str) -> DataFrame:
    """Encounters per patient key of the encounter table, NULL as one group."""
    enc = warehouse(spark, root).dim_encounter
    return enc.groupBy("patient_key").agg(F.count(F.lit(1)).alias("encounters"))


def diagnosis_coding_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per discharge month and months passed since: the share of its diagnosis rows that had arrived.

    A row counts once, when it first arrived; repeats and reloads add nothing.  Rows that
    arrived before the month of discharge count as on time (lag 0).
    """
    wh = warehouse(spark, root)
    first = reload_dedupe(wh.rel_encounter_diagnosis).select("encounter_key", month_start(F.col("first_loaded_at")).alias("arrived"))
    discharged = wh.dim_encounter.where(F.col("discharge_date").isNotNull()).select(
        "encounter_key", month_start(F.col("discharge_date")).alias("discharge_month"))
    months = 12 * (F.year("arrived") - F.year("discharge_month")) + F.month("arrived") - F.month("discharge_month")
    per = (first.join(discharged, "encounter_key")
           .groupBy("discharge_month", F.greatest(months, F.lit(0)).alias("lag_months"))
           .agg(F.count(F.lit(1)).alias("new_rows")))
    month = Window.partitionBy("discharge_month")
    so_far = F.sum("new_rows").over(month.orderBy("lag_months").rowsBetween(Window.unboundedPreceding, 0))
    return per.select("discharge_month", "lag_months", "new_rows", so_far.alias("cumulative_rows"),
                      (so_far / F.sum("new_rows").over(month)).alias("completeness"))
