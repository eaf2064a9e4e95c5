"""Plan shape: built-in measures stay in the JVM, counts never build lists, pruning works."""

import pytest

from tests.conftest import data_dir
from wardlens.plans import extracts, jobs, measures, scorecard, stays


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [measures.diagnosis_documents, measures.liveborn_diagnosis,
                                measures.icd_procedure_count, scorecard.measure_scorecard,
                                extracts.extract_patients])
def test_no_python_in_built_in_measures(spark, fn):
    plan = _plan(fn(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("fn", [measures.icd_procedure_count, scorecard.measure_scorecard])
def test_counts_do_not_collect_lists(spark, fn):
    assert "collect_list" not in _plan(fn(spark, data_dir("sf0.001")))


def test_cohort_has_no_window_and_pushes_its_cutoff(spark):
    plan = _plan(extracts.extract_procedures(spark, data_dir("sf0.01"), n=1000))
    assert "Window" not in plan
    assert "LessThanOrEqual(encounter_key" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.los_elapsed_by_record_function(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<encounter_key:bigint,admission_date:timestamp,discharge_date:timestamp>" in plan


def test_cohort_extract_needs_no_shuffle(spark):
    plan = _plan(extracts.extract_diagnoses(spark, data_dir("sf0.01"), n=1000))
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_scorecard_shuffles_each_input_once(spark):
    plan = _plan(scorecard.measure_scorecard(spark, data_dir("sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 3


def test_readmissions_need_no_join(spark):
    assert "Join" not in _plan(stays.readmissions_30day(spark, data_dir("sf0.01")))


def test_bucketed_warehouse_removes_shuffles(spark, scratch):
    import os
    import uuid

    from wardlens.sources.warehouse import store_bucketed

    db = f"bucketed_{uuid.uuid4().hex[:8]}"
    wh = store_bucketed(spark, data_dir("sf0.001"), db, os.path.join(scratch, db), buckets=4)
    for fn in (measures.diagnosis_documents, scorecard.measure_scorecard):
        bucketed = fn(spark, wh)
        assert "Exchange hashpartitioning" not in _plan(bucketed)
        files = fn(spark, data_dir("sf0.001"))
        assert bucketed.exceptAll(files).count() == 0 and files.exceptAll(bucketed).count() == 0
