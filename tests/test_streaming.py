"""Stream jobs over small tables whose loads arrive as several files."""

import datetime as dt
import os
import uuid

import pytest

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wardlens.plans.measures import liveborn_diagnosis, los_calendar
from wardlens.sources.warehouse import TABLE_SCHEMAS, Warehouse
from wardlens.streaming import measures as S


def _run_dir(scratch):
    return os.path.join(scratch, f"stream-{uuid.uuid4().hex}")


def _ts(day, hour=0):
    return dt.datetime(2021, 1, 1, hour) + dt.timedelta(days=day)


def _encounters(spark, rows):
    # Made-up encounter rows: (key, patient, admission day, discharge day, loaded day).
    full = [(k, p, None if a is None else _ts(a, 8), None if d is None else _ts(d, 17),
             "CCC_IP", None, None, None, None, _ts(ld)) for k, p, a, d, ld in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["dim_encounter"])


def _write_loads(df, folder, column="loaded_at"):
    days = sorted({r[0] for r in df.select(F.to_date(column)).distinct().collect()})
    for day in days:
        df.where(F.to_date(column) == F.lit(day)).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("stop_after", [1, 3])
def test_los_stream_matches_batch_and_resumes(spark, scratch, stop_after):
    run = _run_dir(scratch)
    enc = _encounters(spark, [(1, 1, 0, 2, 3), (2, 1, 5, 4, 6), (3, 2, None, 3, 7),
                              (4, 2, 8, None, 9), (5, 3, 9, 9, 10)])
    _write_loads(enc, f"{run}/src")
    S.run_los_stream(spark, f"{run}/src", f"{run}/out", f"{run}/cp", max_files_per_trigger=1,
                     stop_after_batches=stop_after)
    out = S.run_los_stream(spark, f"{run}/src", f"{run}/out", f"{run}/cp", max_files_per_trigger=1)
    want = sorted(tuple(r) for r in los_calendar(enc).collect())
    assert sorted(tuple(r) for r in out.collect()) == want


def test_watermark_drops_rows_far_behind(spark, scratch):
    run = _run_dir(scratch)
    # Loads 1 and 2 see days 100 and 101.  Late rows are judged against the
    # watermark of the batch before, so in load 3 day 10 (90 days behind) is
    # dropped and day 80 (within 30 days of day 100) is kept.
    enc = _encounters(spark, [(1, 1, 100, 101, 200), (4, 1, 101, 102, 250),
                              (2, 1, 10, 11, 300), (3, 1, 80, 81, 300)])
    _write_loads(enc, f"{run}/src")
    out = S.run_admissions_per_day(spark, f"{run}/src", f"{run}/t", f"{run}/cp",
                                   max_files_per_trigger=1)
    got = {r["day"]: r["admissions"] for r in out.collect()}
    day = dt.date(2021, 1, 1)
    assert got == {day + dt.timedelta(days=100): 1, day + dt.timedelta(days=101): 1,
                   day + dt.timedelta(days=80): 1}


def test_running_counts_include_late_rows(spark, scratch):
    run = _run_dir(scratch)
    rows = [(1, 10, 1, _ts(0)), (1, 11, 2, _ts(0)), (2, 10, 1, _ts(1)), (1, 10, 1, _ts(2)),
            (1, 10, 1, _ts(2)), (9, 12, None, _ts(3))]
    bridge = spark.createDataFrame(rows, TABLE_SCHEMAS["rel_encounter_procedure"])
    _write_loads(bridge, f"{run}/src")
    out = S.run_procedure_count_stream(spark, f"{run}/src", f"{run}/t", f"{run}/cp", buckets=4,
                                       max_files_per_trigger=1)
    assert sorted(tuple(r) for r in out.collect()) == [(1, 4), (2, 1), (9, 1)]


def test_liveborn_stream_matches_batch(spark, scratch):
    run, root = _run_dir(scratch), data_dir("sf0.001")
    warehouse = Warehouse(spark, root=root)
    warehouse.rel_encounter_diagnosis.repartition(3).write.parquet(f"{run}/source")
    got = S.run_liveborn_stream(spark, f"{run}/source", warehouse, f"{run}/table", f"{run}/checkpoint",
                                max_files_per_trigger=1)
    columns = ["encounter_id", "has_liveborn_diagnosis"]
    want = {tuple(r) for r in liveborn_diagnosis(spark, root).select(*columns).collect()}
    assert {tuple(r) for r in got.select(*columns).collect()} == want
    assert any(flag for _, flag in want)


def _documents(rows):
    return {r.encounter_id: None if r.procedures is None else [tuple(e) for e in r.procedures] for r in rows}


@pytest.mark.parametrize("files", [1, 3])
def test_procedure_documents_stream_matches_batch(spark, scratch, files):
    from wardlens.plans.measures import procedure_documents

    run, root = _run_dir(scratch), data_dir("odd")
    warehouse = Warehouse(spark, root=root)
    warehouse.rel_encounter_procedure.repartition(3).write.parquet(f"{run}/source")
    got = S.run_procedure_documents_stream(spark, f"{run}/source", warehouse, f"{run}/table", f"{run}/checkpoint",
                                           buckets=5, max_files_per_trigger=files).collect()
    assert len(got) == warehouse.dim_encounter.count()
    assert _documents(got) == _documents(procedure_documents(spark, root).collect())


@pytest.mark.parametrize("stop", ["before storing", "before replacing", "half-way", "before noting"])
def test_procedure_documents_survive_a_stop_in_mid_batch(spark, scratch, small, monkeypatch, stop):
    """Made-up procedure rows in three loads; the job stops at some point of the second."""
    from wardlens.operators import merge

    root = small(dim_encounter=[{"encounter_key": k} for k in range(6)], dim_code_system=[{"code_system_key": 1, "code_system_desc": "CPT"}],
                 dim_procedure=[{"procedure_key": k, "code": f"c{k}", "code_system_key": 1} for k in range(4)])
    run, warehouse = _run_dir(scratch), Warehouse(spark, root=root)
    loads = [[(0, 1), (1, 2), (1, 2), (9, 1)], [(0, 0), (1, 2), (2, 7), (3, None)], [(0, 3), (5, 1)]]
    rows = [(e, p, None, _ts(day)) for day, load in enumerate(loads) for e, p in load]
    _write_loads(spark.createDataFrame(rows, TABLE_SCHEMAS["rel_encounter_procedure"]), f"{run}/source")

    def start():
        return _documents(S.run_procedure_documents_stream(spark, f"{run}/source", warehouse, f"{run}/table", f"{run}/checkpoint",
                                                           buckets=3, max_files_per_trigger=1).collect())

    write, call, calls = merge._write, merge.OnceMerger.__call__, []

    def stopping_write(rows, path, dynamic):
        if dynamic:
            calls.append(path)
        if len(calls) == 2 and dynamic:
            if stop == "half-way":  # some buckets are new, others not yet
                write(rows.where("_bucket = 0"), path, dynamic)
            raise RuntimeError("stopped")
        write(rows, path, dynamic)

    def stopping_call(self, load, load_id):
        if stop == "before storing" and load_id == 1:
            raise RuntimeError("stopped")
        call(self, load, load_id)
        if stop == "before noting" and load_id == 1:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        if stop in ("before replacing", "half-way"):
            patch.setattr(merge, "_write", stopping_write)
        else:
            patch.setattr(merge.OnceMerger, "__call__", stopping_call)
        with pytest.raises(Exception, match="stopped"):
            start()
    want = {"0": [("c0", "CPT"), ("c1", "CPT"), ("c3", "CPT")], "1": [("c2", "CPT")] * 3, "2": [(None, None)], "3": [(None, None)],
            "4": None, "5": [("c1", "CPT")]}
    assert start() == want and start() == want
