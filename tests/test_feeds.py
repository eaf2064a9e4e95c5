"""Feeds: exact round trip of awkward values, quarantine of bad lines, header checks."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from wardlens.sources.feeds import feed_sink, feed_source, snake_case


def _dir(scratch):
    path = os.path.join(scratch, f"feeds-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


def test_snake_case_names():
    assert [snake_case(h) for h in ("EncounterID", "DateofBirth", "MSDRG", "APRDRG",
                                    "InpatientOutpatientFlag", "PresentOnAdmission")] == [
        "encounter_id", "dateof_birth", "msdrg", "aprdrg", "inpatient_outpatient_flag",
        "present_on_admission"]


def test_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up procedure rows with separators, quotes and spaces inside values.
    rows = [("1", "A|B", 'say "x"', 1), ("2", "  padded  ", "", None), ("3", None, "ICD-9-PCS", 2),
            ("01", "line", "tab\there", -4)]
    df = spark.createDataFrame(rows, "encounter_id string, code string, code_system string, sequence int")
    path = os.path.join(_dir(scratch), "procedures")
    feed_sink(df, "procedures", path)
    loaded, rejected = feed_source(spark, "procedures", path)
    assert rejected.count() == 0
    got = sorted(tuple(r) for r in loaded.collect())
    want = sorted((a, b, c if c != "" else None, d) for a, b, c, d in rows)
    assert got == want


def test_bad_lines_are_quarantined(spark, scratch):
    base = _dir(scratch)
    path = os.path.join(base, "patients")
    os.makedirs(path)
    # Made-up patient lines: one good, one short, one with an impossible date; BOM and CRLF.
    text = ("﻿PatientID|FirstName|LastName|DateofBirth|Gender\r\n"
            "7|Ann|Doe|2000-02-29|F\r\n"
            "8|Bob\r\n"
            "9|Cy|Roe|2001-02-30|M\r\n"
            "10|||2001-03-01|\r\n")
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    loaded, rejected = feed_source(spark, "patients", path)
    rows = {r["patient_id"]: r for r in loaded.collect()}
    assert set(rows) == {"7", "10"}
    assert rows["7"]["dateof_birth"] == dt.datetime(2000, 2, 29)
    assert rows["10"]["first_name"] is None and rows["10"]["gender"] is None
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["field count", "value: DateofBirth"]


def test_wrong_header_fails(spark, scratch):
    path = os.path.join(_dir(scratch), "procedures")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("EncounterID|Code|System|Sequence\n1|a|b|1\n")
    loaded, _ = feed_source(spark, "procedures", path)
    with pytest.raises(Exception, match="header"):
        loaded.collect()


def test_documents_from_feed_tables_equal_warehouse_documents(spark, scratch):
    from tests.conftest import data_dir
    from wardlens.plans.feeds import (feed_diagnoses, feed_encounters, feed_procedures,
                                      feed_table_load)
    from wardlens.plans.measures import (diagnosis_documents, diagnosis_documents_from,
                                         procedure_documents, procedure_documents_from)

    root = data_dir("odd")
    db = f"feeds_{uuid.uuid4().hex[:8]}"
    feed_table_load(spark, root, feed_dir=_dir(scratch), database=db, n=500)
    from_feeds = procedure_documents_from(feed_encounters(spark, db), feed_procedures(spark, db))
    cohort_ids = [r[0] for r in from_feeds.select("encounter_id").collect()]
    assert len(cohort_ids) == 500
    from_warehouse = procedure_documents(spark, root).where(F.col("encounter_id").isin(cohort_ids))
    assert from_feeds.exceptAll(from_warehouse).count() == 0
    assert from_warehouse.exceptAll(from_feeds).count() == 0
    # Diagnosis documents too; admission times come back as midnight of their UTC date.
    docs_feeds = diagnosis_documents_from(feed_encounters(spark, db), feed_diagnoses(spark, db))
    docs_wh = diagnosis_documents(spark, root).where(F.col("encounter_id").isin(cohort_ids))
    a = docs_feeds.select("encounter_id", "diagnoses")
    b = docs_wh.select("encounter_id", "diagnoses")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_loaded_feeds_have_the_declared_types(spark, scratch):
    from wardlens.sources.feeds import FEEDS, feed_schema

    path = os.path.join(_dir(scratch), "encounters")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("|".join(h for h, _ in FEEDS["encounters"]) + "\n"
                 + "1|2|2021-01-01|2021-01-03|I|A|B|C|001|002\n")
    loaded, _ = feed_source(spark, "encounters", path)
    assert [(f.name, f.dataType) for f in loaded.schema.fields] == \
        [(f.name, f.dataType) for f in feed_schema("encounters").fields]


def test_line_breaks_and_backslashes_come_back(spark, scratch):
    path = os.path.join(_dir(scratch), "procedures")
    codes = ["two\nlines", "back\\nslash", "end\\", "cr\r|\"q\""]  # made-up codes that need escaping
    rows = spark.createDataFrame([("1", code, "CPT", i) for i, code in enumerate(codes)],
                                 "encounter_id string, code string, code_system string, sequence int")
    feed_sink(rows, "procedures", path)
    loaded, rejected = feed_source(spark, "procedures", path)
    assert [r.code for r in loaded.orderBy("sequence").collect()] == codes and rejected.count() == 0


def test_feed_queries_at_the_same_time(spark):
    from concurrent.futures import ThreadPoolExecutor

    from tests.conftest import data_dir
    from wardlens.plans.feeds import feed_los_calendar, feed_table_load, warehouse_feed_export

    queries = (warehouse_feed_export, feed_table_load, feed_los_calendar)
    run = lambda query: sorted(map(tuple, query(spark, data_dir("sf0.001")).collect()))
    with ThreadPoolExecutor(3) as pool:
        assert list(pool.map(run, queries)) == list(map(run, queries))


@pytest.fixture
def awkward_warehouse(small):
    """Made-up stays whose codes hold everything that could break a line of text."""
    codes = ["V3000", "V3000 ", "V3|000", 'V"3000"', "V3\n000", "\\", "|", '"', " ", "\r\n", "", None]
    day = dt.datetime(2021, 3, 1, 23, 59)
    return small(
        dim_code_system=[{"code_system_key": 1, "code_system_desc": "ICD-9-CM"}, {"code_system_key": 2, "code_system_desc": "ICD|\n10"}],
        dim_diagnosis=[{"diagnosis_key": i, "code": code, "code_system_key": 1} for i, code in enumerate(codes)],
        dim_procedure=[{"procedure_key": i, "code": code, "code_system_key": 2} for i, code in enumerate(codes)],
        dim_encounter=[{"encounter_key": i, "admission_date": day, "discharge_date": day + dt.timedelta(days=i, minutes=1) if i else None}
                       for i in range(len(codes) + 1)],
        rel_encounter_diagnosis=[{"encounter_key": i, "diagnosis_key": i, "diagnosis_sequence": 1} for i in range(len(codes))],
        rel_encounter_procedure=[{"encounter_key": i, "procedure_key": i, "procedure_sequence": k} for i in range(len(codes)) for k in range(i)]
        + [{"encounter_key": 99, "procedure_key": 1}])


def test_measures_published_from_feeds(spark, scratch, awkward_warehouse):
    from wardlens.plans.feeds import feed_measures_publish

    db = f"published_{uuid.uuid4().hex[:8]}"
    want = {(str(i), max(1, i + 1 if i else 1), i if i < 12 else 0, i == 0) for i in range(13)}
    location = _dir(scratch)
    for _ in range(2):  # a rerun replaces the results
        found = [tuple(r) for r in feed_measures_publish(spark, awkward_warehouse, database=db, location=location).collect()]
        assert len(found) == 13 and set(found) == want
    assert {r.encounter_id: r.los for r in spark.table(f"{db}.measure_los").collect()} == {row[0]: row[1] for row in want}
    assert spark.read.parquet(f"{location}/procedure_count").count() == 13
    assert spark.table(f"{db}.procedures_rejected").count() == 0


def test_command_line_exchanges_feeds_and_loads_existing_ones(spark, scratch, awkward_warehouse):
    from wardlens.__main__ import main

    folder, db = _dir(scratch), f"published_{uuid.uuid4().hex[:8]}"
    main(["feed_measures_publish", "--warehouse", awkward_warehouse, "--limit", "5", "--feeds", f"{folder}/feeds",
          "--feed-database", db, "--results", f"{folder}/results"])
    assert sorted(r[0] for r in spark.table(f"{db}.measure_los").select("encounter_id").collect()) == list("01234")
    # Someone adds a line to the feed, and one that doesn't fit.
    with open(f"{folder}/feeds/encounters/part-99999.csv", "w") as fh:
        fh.write(open(next(os.path.join(f"{folder}/feeds/encounters", f) for f in os.listdir(f"{folder}/feeds/encounters")
                           if f.endswith(".csv") and not f.startswith("part-99999"))).readline())
        fh.write("x7|1|2021-01-01|2021-01-04||||||\nx8|1|January|2021-01-04||||||\n")
    main(["feed_measures_publish", "--feeds", f"{folder}/feeds", "--feed-database", db, "--results", f"{folder}/results"])
    assert {r.encounter_id: r.los for r in spark.table(f"{db}.measure_los").collect()}["x7"] == 3
    assert spark.table(f"{db}.measure_los").count() == 6 and spark.table(f"{db}.encounters_rejected").count() == 1
    for wrong in (["feed_measures_publish"], ["warehouse", "--warehouse", "x"], ["los_calendar_job", "--warehouse", "x", "--limit", "3"],
                  ["measure_scorecard", "--warehouse", "x"]):
        with pytest.raises(SystemExit):
            main(wrong)
