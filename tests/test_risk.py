"""Readmission risk: features from earlier visits only, and a ranking better than chance."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardlens.plans.risk import area_under_roc, earlier_visits, readmission_risk, readmission_risk_quality

DAY = 86_400_000_000


def test_area_under_roc_counts_pairs(spark):
    random = np.random.default_rng(1)
    rows = [(float(random.integers(0, 20) / 20.0 ** random.integers(1, 5)), bool(random.random() < 0.3)) for _ in range(300)]
    yes, no = ([s for s, label in rows if label is want] for want in (True, False))
    pairs = [(a > b) + (a == b) / 2 for a in yes for b in no]
    frame = spark.createDataFrame(rows, "risk double, back boolean")
    assert area_under_roc(frame, "risk", "back") == pytest.approx(sum(pairs) / len(pairs))
    assert area_under_roc(frame.where("back"), "risk", "back") is None
    assert area_under_roc(frame.where("false"), "risk", "back") is None


def test_visits_before_discharge(spark):
    """Made-up visits of three patients, one of whom comes very often."""
    random = np.random.default_rng(2)
    start = dt.datetime(2015, 1, 1)
    visits = [(i, 1 + int(random.integers(0, 12)) // 10 if i % 50 else None, start + dt.timedelta(days=int(random.integers(0, 1500)), hours=int(random.integers(0, 3))),
               ("CCC_IP", "CCC_ED", "CCC_OP", None)[i % 4]) for i in range(400)]
    encounters = spark.createDataFrame([*visits, (900, 1, None, "CCC_IP")], "encounter_key long, patient_key long, admission_date timestamp, source_product string")
    stays = encounters.where("encounter_key % 5 = 0 and patient_key is not null and admission_date is not null").withColumn(
        "d", F.unix_micros("admission_date") + F.col("encounter_key") % 7 * DAY)
    found = {r.encounter_key: tuple(r)[1:] for r in earlier_visits(stays, encounters).collect()}
    days = {v[0]: v[2] for v in visits}
    want = {}
    for key, patient, admitted, _ in visits:
        if key % 5 == 0 and patient:
            end = admitted + dt.timedelta(days=key % 7)
            before = [v for v in visits if v[1] == patient and v[2] < end]
            near = [v for v in before if v[2] >= end - dt.timedelta(days=180)]
            want[key] = (len(near), sum(v[3] == "CCC_IP" for v in near), sum(v[3] == "CCC_ED" for v in near),
                         sum(v[2] >= end - dt.timedelta(days=30) for v in before), len(before))
    assert {key: row[:5] for key, row in found.items()} == want and len(days) == 400


def test_risk_ranks_readmitted_stays_higher(spark):
    quality = readmission_risk_quality(spark, data_dir("sf0.1")).first()
    assert quality.readmitted >= 100 and quality.area_under_roc >= 0.65


def test_every_stay_from_2022_has_a_risk(spark, small):
    root = data_dir("odd")
    risks = readmission_risk(spark, root).collect()
    stays = spark.read.parquet(f"{root}/dim_encounter.parquet").where(
        "source_product = 'CCC_IP' and patient_key is not null and admission_date is not null and discharge_date >= '2022-01-01'")
    assert sorted(r.encounter_key for r in risks) == sorted(r.encounter_key for r in stays.collect())
    assert all(0 <= r.risk <= 1 for r in risks)
    assert readmission_risk(spark, small()).count() == 0
    late = small(dim_encounter=[{"encounter_key": 1, "patient_key": 1, "source_product": "CCC_IP", "admission_date": dt.datetime(2023, 1, 1),
                                 "discharge_date": dt.datetime(2023, 1, 2)}])  # made up: nothing to learn from
    assert [r.risk for r in readmission_risk(spark, late).collect()] == [0.5]
