"""Binding to a declared schema fails early on missing columns or other types."""

import pytest

from wardlens.operators.records import map_records
from wardlens.operators.schema import SchemaMismatch, conform_schema
from wardlens.plans.jobs import (ENCOUNTER_RECORD, LOS_RESULT, PROCEDURE_DOCUMENT,
                                 elapsed_los_record)


def test_binds_by_name_and_reorders(spark):
    df = spark.createDataFrame([(None, "7", None, 1)],
                               "discharge_datetime timestamp, encounter_id string, "
                               "admission_datetime timestamp, extra int")
    bound = conform_schema(df, ENCOUNTER_RECORD)
    assert bound.columns == ["encounter_id", "admission_datetime", "discharge_datetime"]
    assert [tuple(r) for r in map_records(df, elapsed_los_record, ENCOUNTER_RECORD,
                                          LOS_RESULT).collect()] == [("7", 1)]


def test_missing_column_fails_before_any_job(spark):
    df = spark.createDataFrame([("7", None)], "encounter_id string, admission_datetime timestamp")
    with pytest.raises(SchemaMismatch, match="discharge_datetime: missing"):
        map_records(df, elapsed_los_record, ENCOUNTER_RECORD, LOS_RESULT)


def test_wider_type_fails_instead_of_narrowing(spark):
    df = spark.createDataFrame([(7, None, None)], "encounter_id bigint, admission_datetime timestamp, "
                                                  "discharge_datetime timestamp")
    with pytest.raises(SchemaMismatch, match="encounter_id: expected string, found bigint"):
        conform_schema(df, ENCOUNTER_RECORD)


def test_nested_fields_are_checked(spark):
    df = spark.createDataFrame([("1", [(1, "x")])],
                               "encounter_id string, procedures array<struct<code: int, code_system: string>>")
    with pytest.raises(SchemaMismatch, match=r"procedures\[\]\.code: expected string, found int"):
        conform_schema(df, PROCEDURE_DOCUMENT)
