"""Properties that hold on the whole tables."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardlens.plans import extracts, measures, stays
from wardlens.sources.warehouse import read_table


def test_stay_measures_relate(spark):
    enc = read_table(spark, data_dir("sf0.01"), "dim_encounter")
    both = measures.los_calendar(enc).withColumnRenamed("los", "c").join(
        measures.los_elapsed(enc).withColumnRenamed("los", "e"), "encounter_id")
    bad = both.where((F.col("c") < 1) | (F.col("e") < 1) | ~(F.col("c") - F.col("e")).isin(0, 1))
    assert bad.count() == 0
    assert both.count() == enc.count()


@pytest.mark.parametrize("fn", [measures.diagnosis_documents, extracts.cohort_row_numbers,
                                stays.care_episodes, stays.readmissions_30day])
def test_partition_count_changes_nothing(spark, fn):
    root = data_dir("odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = fn(spark, root)
        few_rows = sorted(map(repr, few.collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many_rows = sorted(map(repr, fn(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert few_rows == many_rows


@pytest.mark.parametrize("name", ["extract_encounters", "monthly_admissions_by_setting",
                                  "top_primary_diagnoses_by_year", "age_at_admission",
                                  "newborn_without_liveborn_code", "inpatient_midnight_census"])
def test_session_time_zone_changes_nothing(spark, name):
    from tests.queries import QUERIES

    root = data_dir("odd")
    old = spark.conf.get("spark.sql.session.timeZone")

    def rows_in(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = QUERIES[name](spark, root)
        for f in df.schema.fields:
            if f.dataType.typeName() == "timestamp":
                # Instants are compared, not their local rendering.
                df = df.withColumn(f.name, F.unix_micros(f.name))
        return sorted(map(repr, df.collect()))

    try:
        assert rows_in("America/Los_Angeles") == rows_in("UTC")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
