"""Procedure documents and counts on small hand-made encounters."""

from pyspark.sql import functions as F

from wardlens.operators.nesting import collect_structs, nest_children
from wardlens.plans.jobs import procedure_count_record, procedure_counts_from_documents
from wardlens.plans.measures import liveborn_from_documents, procedure_documents_from


def test_documents_keep_parents_and_null_lists(spark):
    # Made-up stays: two procedures, none, one repeated; and rows of no stay.
    enc = spark.createDataFrame([(71,), (72,), (73,)], "encounter_key long")
    procs = spark.createDataFrame(
        [(71, "99213", "CPT"), (71, "0DTJ4ZZ", "ICD-10-PCS"), (73, "G0008", "HCPCS"), (73, "G0008", "HCPCS"),
         (80, "99213", "CPT"), (None, "99213", "CPT")], "encounter_key long, code string, code_system string")
    docs = {r["encounter_id"]: r["procedures"] for r in procedure_documents_from(enc, procs).collect()}
    assert docs["72"] is None and len(docs) == 3
    assert [tuple(p) for p in docs["71"]] == [("0DTJ4ZZ", "ICD-10-PCS"), ("99213", "CPT")]
    assert [tuple(p) for p in docs["73"]] == [("G0008", "HCPCS")] * 2


def test_counts_from_documents(spark):
    lists = {"none": None, "empty": [], "nulls": [(None, None)], "three": [("99213", "CPT")] * 3}  # made up
    docs = spark.createDataFrame(list(lists.items()), "encounter_id string, procedures array<struct<code: string, code_system: string>>")
    got = {r[0]: r[1] for r in procedure_counts_from_documents(docs).collect()}
    assert got == {"none": 0, "empty": 0, "nulls": 1, "three": 3}
    assert {k: procedure_count_record({"encounter_id": k, "procedures": v})["procedure_count"] for k, v in lists.items()} == got


def test_duplicate_parents_give_two_documents(spark):
    parents = spark.createDataFrame([(1,), (1,), (2,)], "k long")
    kids = spark.createDataFrame([(1, "a"), (1, "a")], "k long, v string")
    out = nest_children(parents, collect_structs(kids, "k", ["v"], "vs"), "k")
    assert sorted(r["k"] for r in out.collect()) == [1, 1, 2]
    assert out.where("k = 1").select(F.array_size("vs")).distinct().first()[0] == 2


def test_liveborn_flag_edge_cases(spark):
    # Made-up diagnosis lists around the liveborn codes.
    rows = [
        ("a", [("V3000", "ICD-9-CM", 1)]), ("b", [("Z3800", "ICD-10-CM", 1)]),
        ("c", [("V3000", "ICD-10-CM", 1)]), ("d", [("V3000", "ICD-9-CM", 2)]),
        ("e", [("V3000", "ICD-9-CM", None)]), ("f", [("V30.00", "ICD-9-CM", 1)]),
        ("g", None), ("h", [("z3800", "ICD-10-CM", 1), ("Z3800", "ICD-10-CM", 1)]),
    ]
    docs = spark.createDataFrame(
        [(k, None, d) for k, d in rows],
        "encounter_id string, admission_datetime timestamp, "
        "diagnoses array<struct<code: string, code_system: string, sequence: int>>")
    got = {r[0]: r[2] for r in liveborn_from_documents(docs).collect()}
    assert got == {"a": True, "b": True, "c": False, "d": False, "e": False, "f": False,
                   "g": False, "h": True}


def test_expression_text_equals_column_measure(spark):
    from tests.conftest import data_dir
    from wardlens.plans.measures import los_calendar, los_calendar_expr
    from wardlens.sources.warehouse import read_table

    enc = read_table(spark, data_dir("odd"), "dim_encounter")
    a, b = los_calendar(enc), los_calendar_expr(enc)
    assert a.schema == b.schema
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sql_and_dataframe_top_lists_agree(spark):
    from tests.conftest import data_dir
    from wardlens.plans.measures import icd_procedure_count_top100, icd_procedure_count_top100_sql

    root = data_dir("sf0.01")
    assert icd_procedure_count_top100(spark, root).collect() == \
        icd_procedure_count_top100_sql(spark, root).collect()


def test_first_matching_element(spark):
    from wardlens.functions.arrays import array_first

    docs = spark.createDataFrame(
        [("a", [("X1", 2), ("X2", 1), ("X3", 1)]), ("b", [("X1", 2)]), ("c", None)],
        "id string, d array<struct<code: string, sequence: int>>")
    got = {r[0]: r[1] for r in docs.select(
        "id", array_first(F.col("d"), lambda e: e["sequence"] == 1)["code"]).collect()}
    assert got == {"a": "X2", "b": None, "c": None}
