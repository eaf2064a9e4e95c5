"""Predicting the elapsed length of stay of inpatient encounters at admission.

Eligible stays are inpatient encounters with both ends and a non-negative
stay; the label is the elapsed-day length of stay.  Training uses stays
admitted before the split date, evaluation those admitted from then on.
Only what is known at admission is used.

Stays are right-skewed and the quality measure is the mean absolute error,
whose best constant is the median; the model therefore predicts conditional
medians.  It learns the median stay of every segment of a hierarchy
(newborn x admission source, then newborn, then all stays) on the training
stays, and predicts from the most specific segment with enough training
stays.  Medians come from ``percentile_approx``, a fixed-size sketch per
segment, so a segment holding most stays costs no more memory than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.codes import INPATIENT
from wardlens.functions.dates import age_at, utc_date, utc_instant
from wardlens.functions.stay import los_elapsed_days
from wardlens.operators.lookups import lookup
from wardlens.plans.common import encounter_id, warehouse
from wardlens.sources.warehouse import Warehouse

SPLIT_DATE = "2022-01-01"
LEVELS: tuple[tuple[str, ...], ...] = (("newborn", "admission_source"), ("newborn",), ())
PARENT_ROWS = 30  # a wider segment's median weighs as much as so many rows
ACCURACY = 10_000


def eligible_stays(wh: Warehouse, split_date: str = SPLIT_DATE) -> DataFrame:
    enc = wh.dim_encounter.where(
        (F.col("source_product") == F.lit(INPATIENT)) & F.col("admission_date").isNotNull()
        & F.col("discharge_date").isNotNull() & (F.col("discharge_date") >= F.col("admission_date")))
    return enc.select("encounter_key", "patient_key", "admission_date", "admission_source_key",
                      los_elapsed_days(F.col("admission_date"), F.col("discharge_date")).alias("los"),
                      (F.col("admission_date") < utc_instant(split_date)).alias("is_train"))


def admission_features(wh: Warehouse, stays: DataFrame) -> DataFrame:
    """Per stay, what is known at admission: patient, age, newborn flag, source and type."""
    pts = wh.dim_patient.select("patient_key", "gender", "date_of_birth")
    src = lookup(wh.dim_admission_source, wh.dim_admission_type, "admission_type_key",
                 "admission_type_key", {"admission_type": "admission_type_code"})
    df = stays.join(pts, "patient_key", "left")
    df = lookup(df, src, "admission_source_key", "admission_source_key",
                {"admission_source": "admission_source_code", "admission_type": "admission_type"})
    newborn = utc_date(F.col("admission_date")) == utc_date(F.col("date_of_birth"))
    return df.select(
        "encounter_key", "los", "is_train", "gender", "admission_source", "admission_type",
        age_at(F.col("date_of_birth"), F.col("admission_date")).alias("age"),
        F.coalesce(newborn, F.lit(False)).alias("newborn"))


class SegmentMedianModel:
    """Median label per segment of a hierarchy (most specific first), blended with the wider segments'."""

    def __init__(self, levels: Sequence[Sequence[str]] = LEVELS, label: str = "los",
                 parent_rows: int = PARENT_ROWS, accuracy: int = ACCURACY):
        self.levels = [tuple(lv) for lv in levels]
        self.label = label
        self.parent_rows = parent_rows
        self.accuracy = accuracy
        self.tables: list = []

    def fit(self, train: DataFrame) -> "SegmentMedianModel":
        """Learn the segment medians; the overall median is kept as one number."""
        self.tables = []
        for i, cols in enumerate(self.levels):
            median = F.percentile_approx(self.label, 0.5, self.accuracy).cast("double")
            if cols:
                self.tables.append(train.groupBy(*cols).agg(
                    median.alias(f"_m{i}"), F.count(F.lit(1)).alias(f"_n{i}")))
            else:
                self.tables.append(train.agg(median).first()[0])
        return self

    def transform(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        out = rows
        for i, (cols, table) in enumerate(zip(self.levels, self.tables)):
            # eqNullSafe: a NULL segment value is a segment of its own.
            if cols:
                t = table.select(*[F.col(c).alias(f"_k{i}_{c}") for c in cols], f"_m{i}", f"_n{i}")
                cond = None
                for c in cols:
                    part = out[c].eqNullSafe(t[f"_k{i}_{c}"])
                    cond = part if cond is None else cond & part
                out = out.join(t, cond, "left").drop(*[f"_k{i}_{c}" for c in cols])
            else:
                out = out.withColumns({f"_m{i}": F.lit(table).cast("double"),
                                       f"_n{i}": F.lit(None).cast("long")})
        # From the widest segment to the narrowest, each median counts by its number of rows.
        pick = None
        for i in reversed(range(len(self.levels))):
            own, rows_ = F.col(f"_m{i}"), F.col(f"_n{i}")
            pick = own if pick is None else F.when(own.isNull(), pick).otherwise(
                (own * rows_ + pick * self.parent_rows) / (rows_ + self.parent_rows))
        drop = [f"_m{i}" for i in range(len(self.levels))] + [f"_n{i}" for i in range(len(self.levels))]
        return out.withColumn(output, pick).drop(*drop)


def scored_test_stays(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    feats = admission_features(wh, eligible_stays(wh))
    train = feats.where(F.col("is_train"))
    model = SegmentMedianModel().fit(train)
    return model.transform(feats.where(~F.col("is_train"))), train


def los_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predicted elapsed length of stay for inpatient stays admitted from the split date on."""
    scored, _ = scored_test_stays(warehouse(spark, root))
    return scored.select(encounter_id(),
                         F.greatest(F.col("prediction"), F.lit(1.0)).alias("predicted_los"))


def los_prediction_quality(spark: SparkSession, root: str) -> DataFrame:
    """Test mean absolute error of the model beside that of the training median."""
    scored, train = scored_test_stays(warehouse(spark, root))
    median = train.agg(F.percentile_approx("los", 0.5, ACCURACY)).first()[0]
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.greatest(F.col("prediction"), F.lit(1.0)) - F.col("los"))).alias("model_mae"),
        F.avg(F.abs(F.lit(median).cast("double") - F.col("los"))).alias("baseline_mae"))
