"""Inpatient stays against their diagnosis-related group: relative weights and unusually long stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.codes import INPATIENT
from wardlens.functions.dates import month_start
from wardlens.functions.stay import los_calendar_days
from wardlens.operators.lookups import lookup, lookup_as_of
from wardlens.plans.common import warehouse


def case_mix_index_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean relative MS-DRG weight of the inpatient stays discharged in each UTC month.

    A stay weighs what the list in force at its discharge says about its code; corrections
    published later for the same date replace the earlier value.  Stays without a code or a
    weight count in ``stays`` only.
    """
    wh = warehouse(spark, root)
    stays = wh.dim_encounter.where((F.col("source_product") == F.lit(INPATIENT)) & F.col("discharge_date").isNotNull())
    stays = lookup(stays.select("discharge_date", "ms_drg_key"), wh.dim_drg, "ms_drg_key", "drg_key", {"msdrg": "drg_code"})
    weighed = lookup_as_of(stays, wh.ms_drg_weight, "msdrg", "discharge_date", "drg_code", "effective_from",
                           "drg_weight_key", {"weight": "relative_weight"})
    weight = F.nanvl("weight", F.lit(None).cast("double"))
    return (weighed.groupBy(month_start(F.col("discharge_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("stays"), F.count(weight).alias("weighted_stays"),
                 F.avg(weight).alias("case_mix_index")))


def exact_percentile(counts: DataFrame, group: str, value: str, rows: str, numerator: int, denominator: int) -> DataFrame:
    """Per group, the value at position ceil(n * numerator / denominator) of its n sorted rows: ``group, percentile``.

    ``counts`` has one row per group and value with the number of ``rows`` that have it, so a group
    costs as many rows as it has different values, however many rows it stands for.
    """
    own = Window.partitionBy(group)
    up_to = F.sum(rows).over(own.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    reached = up_to * F.lit(denominator) >= F.sum(rows).over(own) * F.lit(numerator)
    return (counts.select(group, F.when(reached, F.col(value)).alias("__at_or_above"))
            .groupBy(group).agg(F.min("__at_or_above").alias("percentile")))


def los_outliers_by_ms_drg(spark: SparkSession, root: str) -> DataFrame:
    """Inpatient stays longer, in calendar days, than the 90th percentile of their MS-DRG."""
    wh = warehouse(spark, root)
    stays = lookup(wh.dim_encounter.where(F.col("source_product") == F.lit(INPATIENT)), wh.dim_drg,
                   "ms_drg_key", "drg_key", {"msdrg": "drg_code"}).where(F.col("msdrg").isNotNull())
    stays = stays.select("encounter_key", "patient_key", "msdrg",
                         los_calendar_days(F.col("admission_date"), F.col("discharge_date")).alias("los"))
    lengths = stays.groupBy("msdrg", "los").agg(F.count(F.lit(1)).alias("stays"))
    limits = exact_percentile(lengths, "msdrg", "los", "stays", 9, 10).withColumnRenamed("percentile", "p90_los")
    return (stays.join(limits, "msdrg").where(F.col("los") > F.col("p90_los"))
            .select("encounter_key", "patient_key", "msdrg", "los", "p90_los"))
