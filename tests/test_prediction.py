"""Length-of-stay prediction: date split, admission-time features, beats the median."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardlens.plans.prediction import SegmentMedianModel, los_prediction, los_prediction_quality


def test_beats_training_median(spark):
    q = los_prediction_quality(spark, data_dir("sf0.01")).first()
    assert q["test_rows"] > 0
    assert q["model_mae"] < q["baseline_mae"]


def test_predicts_each_later_stay_once(spark):
    root = data_dir("sf0.01")
    pred = los_prediction(spark, root)
    enc = spark.read.parquet(f"{root}/dim_encounter.parquet")
    later = enc.where((F.col("source_product") == "CCC_IP") & F.col("discharge_date").isNotNull()
                      & (F.col("discharge_date") >= F.col("admission_date"))
                      & (F.col("admission_date") >= F.lit("2022-01-01 00:00:00").cast("timestamp")))
    assert pred.count() == pred.select("encounter_id").distinct().count() == later.count()
    assert pred.where(F.col("predicted_los") <= 0).count() == 0


def test_segments_blend_with_wider_ones(spark):
    train = spark.createDataFrame([("a", 1)] * 5 + [("b", 9)] * 40 + [(None, 2)] * 35, "seg string, los int")
    model = SegmentMedianModel(levels=[("seg",), ()], parent_rows=10).fit(train)
    rows = spark.createDataFrame([("a",), ("b",), (None,), ("c",)], "seg string")
    got = {r["seg"]: round(r["prediction"], 6) for r in model.transform(rows).collect()}
    assert got == {"a": round(25 / 15, 6), "b": round(380 / 50, 6), None: 2.0, "c": 2.0}
