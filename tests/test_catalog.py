"""Publishing results: overwrite, register once, refresh, refuse conflicting tables."""

import os
import uuid

import pytest

from wardlens.sources.catalog import TableConflict, publish


def _name():
    return f"t{uuid.uuid4().hex[:8]}"


def test_rerun_replaces_rows_in_same_session(spark, scratch):
    path = os.path.join(scratch, _name())
    table = f"results_test.{_name()}"
    first = spark.createDataFrame([("1", 2), ("2", 3)], "encounter_id string, los int")
    assert publish(first, path, table).count() == 2
    second = spark.createDataFrame([("9", 1)], "encounter_id string, los int")
    publish(second, path, table)
    assert [tuple(r) for r in spark.table(table).collect()] == [("9", 1)]


def test_conflicting_table_fails_before_writing(spark, scratch):
    path = os.path.join(scratch, _name())
    table = f"results_test.{_name()}"
    publish(spark.createDataFrame([("1", 2)], "encounter_id string, los int"), path, table)
    wrong_type = spark.createDataFrame([("1", 2)], "encounter_id string, los long")
    with pytest.raises(TableConflict):
        publish(wrong_type, path, table)
    with pytest.raises(TableConflict):
        publish(spark.createDataFrame([("1", 5)], "encounter_id string, los int"),
                os.path.join(scratch, _name()), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [("1", 2)]


def test_queries_run_over_catalog_tables(spark):
    from tests.conftest import data_dir
    from wardlens.plans.scorecard import measure_scorecard
    from wardlens.sources.warehouse import WAREHOUSE_TABLES, Warehouse, table_path

    root = data_dir("sf0.001")
    db = f"wh_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    for t in WAREHOUSE_TABLES:
        spark.sql(f"CREATE TABLE {db}.{t} USING parquet LOCATION '{table_path(root, t)}'")
    from_catalog = measure_scorecard(spark, Warehouse(spark, database=db))
    from_files = measure_scorecard(spark, root)
    assert from_catalog.exceptAll(from_files).count() == 0
    assert from_files.exceptAll(from_catalog).count() == 0


def test_catalog_inspection_and_scan(spark, scratch):
    from wardlens.sources.catalog import catalog_inspect, table_scan

    path = os.path.join(scratch, _name())
    name = _name()
    publish(spark.createDataFrame([("1", 2)], "encounter_id string, los int"), path,
            f"inspect_test.{name}")
    assert "inspect_test" in {r[0] for r in catalog_inspect(spark).collect()}
    assert name in {r["tableName"] for r in catalog_inspect(spark, "inspect_test").collect()}
    described = {r["col_name"]: r["data_type"] for r in
                 catalog_inspect(spark, "inspect_test", name).collect()}
    assert described == {"encounter_id": "string", "los": "int"}
    assert table_scan(spark, name, "inspect_test").count() == 1


def test_command_line_runs_jobs_and_queries(spark, scratch):
    from tests.conftest import data_dir
    from wardlens.__main__ import main

    root = data_dir("sf0.001")
    table = f"cli_test.{_name()}"
    main(["los_calendar_job", "--warehouse", root, "--output", os.path.join(scratch, _name()),
          "--table", table])
    assert spark.table(table).count() == spark.read.parquet(f"{root}/dim_encounter.parquet").count()
    out = os.path.join(scratch, _name())
    main(["readmissions_30day", "--warehouse", root, "--output", out])
    assert spark.read.parquet(out).columns == ["encounter_key", "patient_key", "readmitted",
                                               "next_encounter_key"]
    with pytest.raises(SystemExit):
        main(["no_such_query", "--warehouse", root, "--output", out])


def test_reference_counts_list_every_reference_even_for_empty_tables(spark, scratch):
    from tests.conftest import data_dir
    from wardlens.plans.quality import REFERENCES, reference_counts
    from wardlens.sources.warehouse import WAREHOUSE_TABLES, Warehouse, read_table

    db = f"empty_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    for t in WAREHOUSE_TABLES:
        df = read_table(spark, data_dir("sf0.001"), t)
        if t == "rel_encounter_procedure":
            df = df.limit(0)
        df.write.format("parquet").option("path", os.path.join(scratch, db, t)).saveAsTable(f"{db}.{t}")
    rows = {r["reference"]: r for r in reference_counts(Warehouse(spark, database=db)).collect()}
    assert len(rows) == len(REFERENCES)
    assert tuple(rows["rel_encounter_procedure.procedure_key"])[1:] == (0, 0, 0)
