"""The risk that an inpatient stay is followed by a readmission within 30 days.

The model sees what clinicians weigh at discharge: length of stay, how the patient was
admitted, how much was diagnosed, age, and how often the patient came before.  It
learns from stays whose outcome was known by the end of 2021 and scores later ones.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions.codes import INPATIENT
from wardlens.functions.dates import MICROS_PER_DAY, age_at, utc_instant
from wardlens.operators.lookups import lookup
from wardlens.operators.nesting import count_children
from wardlens.plans.common import warehouse
from wardlens.plans.stays import inpatient_stays, readmission_flags
from wardlens.sources.warehouse import Warehouse

TRAIN_UNTIL = "2021-12-01"
SCORE_FROM = "2022-01-01"
PERIOD = 180 * MICROS_PER_DAY
MONTH = 30 * MICROS_PER_DAY
EMERGENCY = "CCC_ED"


def earlier_visits(stays: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per stay, the patient's encounters admitted before its discharge: encounter_key and counts.

    ``recent``, ``recent_inpatient`` and ``recent_emergency`` count the last 180 days, ``last_month`` the last 30,
    ``earlier`` everything; ``known_days`` have passed since the first.  Time is cut into periods of 180 days:
    a window sorts one patient's visits of two periods, and totals per period cover the time before,
    so that a patient with very many visits is spread over many tasks.
    """
    period = F.call_function("div", F.col("t"), F.lit(PERIOD))
    visits = (encounters.where("patient_key is not null and admission_date is not null")
              .select("patient_key", F.unix_micros("admission_date").alias("t"), F.lit(None).cast("long").alias("encounter_key"),
                      (F.col("source_product") == INPATIENT).alias("inpatient"), (F.col("source_product") == EMERGENCY).alias("emergency"))
              .withColumn("period", period))
    asked = stays.select("patient_key", F.col("d").alias("t"), "encounter_key", F.lit(None).cast("boolean").alias("inpatient"),
                         F.lit(None).cast("boolean").alias("emergency")).withColumn("period", period)
    # A visit also stands in the period after its own, where it may be less than 180 days ago.
    shown = visits.withColumn("period", F.explode(F.array("period", F.col("period") + 1)))
    own = Window.partitionBy("patient_key", "period").orderBy("t")

    def count(what: Column, reach: int) -> Column:
        return F.count(F.when(F.col("encounter_key").isNull() & what, 1)).over(own.rangeBetween(-reach, -1))

    in_period = F.call_function("div", F.col("t"), F.lit(PERIOD)) == F.col("period")
    near = shown.union(asked).select(
        "patient_key", "period", "t", "encounter_key", count(F.lit(True), PERIOD).alias("recent"), count(F.col("inpatient"), PERIOD).alias("recent_inpatient"),
        count(F.col("emergency"), PERIOD).alias("recent_emergency"), count(F.lit(True), MONTH).alias("last_month"),
        count(in_period, PERIOD).alias("this_period")).where("encounter_key is not null")
    totals = visits.groupBy("patient_key", "period").agg(F.count(F.lit(1)).alias("visits"), F.min("t").alias("first"))
    # Up to each period of a patient: one row per period with visits, until the next such period.
    so_far = Window.partitionBy("patient_key").orderBy("period")
    totals = totals.select(
        F.col("patient_key").alias("owner"), F.sum("visits").over(so_far).alias("before"), F.min("first").over(so_far).alias("first"),
        F.col("period").alias("after"), F.lead("period").over(so_far).alias("until"))
    past = F.expr("patient_key = owner and period > after and period <= coalesce(until, period)")
    days = F.greatest(F.lit(0), F.coalesce(F.col("t") - F.col("first"), F.lit(0))) / F.lit(float(MICROS_PER_DAY))
    return near.join(totals, past, "left").select(
        "encounter_key", "recent", "recent_inpatient", "recent_emergency", "last_month",
        (F.col("this_period") + F.coalesce("before", F.lit(0))).alias("earlier"), days.alias("known_days"))


def discharge_features(wh: Warehouse, stays: DataFrame) -> DataFrame:
    """encounter_key, d, readmitted and features, an array of numbers without NULLs, of each stay."""
    details = lookup(wh.dim_encounter.select("encounter_key", "patient_key", "admission_date", "admission_source_key"),
                     lookup(wh.dim_admission_source, wh.dim_admission_type, "admission_type_key", "admission_type_key", {"kind": "admission_type_code"}),
                     "admission_source_key", "admission_source_key", {"kind": "kind"})
    details = lookup(details, wh.dim_patient, "patient_key", "patient_key", {"born": "date_of_birth", "gender": "gender"})
    details = details.select("encounter_key", "kind", "gender", age_at(F.col("born"), F.col("admission_date")).alias("age"))
    diagnoses = count_children(wh.rel_encounter_diagnosis, "encounter_key", "diagnoses")
    rows = (stays.join(earlier_visits(stays, wh.dim_encounter), "encounter_key").join(details, "encounter_key")
            .join(diagnoses, "encounter_key", "left"))
    nights = F.greatest(F.col("d") - F.col("a"), F.lit(0)) / F.lit(float(MICROS_PER_DAY))
    per_year = 365.0 * F.col("earlier") / (F.col("known_days") + 180)
    numbers = [F.log1p(c) for c in (nights, F.col("recent"), F.col("recent_inpatient"), F.col("recent_emergency"), F.col("last_month"),
                                    F.col("earlier"), per_year, F.coalesce("diagnoses", F.lit(0)))]
    age = F.coalesce("age", F.lit(50)) / 100
    flags = [F.coalesce(c, F.lit(False)).cast("double") for c in (F.col("age") < 1, F.col("gender") == "F", F.col("kind") == "1", F.col("kind") == "2")]
    return rows.select("encounter_key", "d", "readmitted", F.array(*numbers, age, age * age, *flags).alias("features"))


def area_under_roc(scored: DataFrame, score: str, label: str) -> float | None:
    """Share of (true, false) pairs of ``label`` in which the true one has the higher ``score``; ties count half.

    Counted from ranks: scores from 0 to 1 are cut into ranges, each sorted on its own after the
    totals of the lower ones.  None if all labels are alike.
    """
    counts = (scored.groupBy(F.col(score).alias("s")).agg(F.count(F.when(F.col(label), 1)).alias("yes"), F.count(F.when(~F.col(label), 1)).alias("no"))
              .withColumn("part", F.floor(F.col("s") * 4096)))
    lower = Window.partitionBy("part").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    parts = (counts.withColumn("below", F.coalesce(F.sum("no").over(lower), F.lit(0))).groupBy("part").agg(
        F.sum("yes").alias("yes"), F.sum("no").alias("no"), F.sum(F.col("yes").cast("double") * (F.col("below") + F.col("no") / 2)).alias("won")))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("won") + F.col("yes").cast("double") * F.coalesce(F.sum("no").over(earlier), F.lit(0))
    won, yes, no = parts.select(won.alias("won"), "yes", "no").agg(F.sum("won"), F.sum("yes"), F.sum("no")).first()
    return won / yes / no if yes and no else None


def scored_stays(wh: Warehouse, train_until: str = TRAIN_UNTIL, score_from: str = SCORE_FROM) -> DataFrame:
    """encounter_key, readmitted and risk of the stays discharged from ``score_from`` on."""
    stays = readmission_flags(inpatient_stays(wh.spark, wh), 30, "patient_key", "a", "d")
    rows = discharge_features(wh, stays).withColumn("features", array_to_vector("features"))
    train = rows.where(F.col("d") < F.unix_micros(utc_instant(train_until))).select("features", F.col("readmitted").cast("double").alias("label"))
    later = rows.where(F.col("d") >= F.unix_micros(utc_instant(score_from)))
    train = train.persist()  # read once per step of the fit
    if train.isEmpty():
        return later.select("encounter_key", "readmitted", F.lit(0.5).alias("risk"))
    model = LogisticRegression(regParam=1e-4).fit(train)
    train.unpersist()
    return model.transform(later).select("encounter_key", "readmitted", vector_to_array("probability")[1].alias("risk"))


def readmission_risk(spark: SparkSession, root: str) -> DataFrame:
    """Estimated probability of a readmission within 30 days for every inpatient stay discharged from 2022 on."""
    return scored_stays(warehouse(spark, root)).select("encounter_key", "risk")


def readmission_risk_quality(spark: SparkSession, root: str) -> DataFrame:
    """How well the risk tells readmitted stays from others: scored and readmitted stays, area under the ROC curve."""
    scored = scored_stays(warehouse(spark, root)).checkpoint()
    area = area_under_roc(scored, "risk", "readmitted")
    return scored.agg(F.count(F.lit(1)).alias("scored_stays"), F.count(F.when(F.col("readmitted"), 1)).alias("readmitted"),
                      F.lit(area).cast("double").alias("area_under_roc"))
