"""Released encounters: codes for keys, nothing finer than the rule allows."""

import datetime as dt
import uuid

import pytest

from tests.conftest import data_dir
from wardlens.plans.release import Pseudonyms, deidentified_encounters

SECRET = "made up for this test"


@pytest.fixture
def root(small):
    """Made-up stays of four patients, one of them over 89, one unknown."""
    born = {1: dt.datetime(1930, 6, 2), 2: dt.datetime(1931, 6, 1), 3: None, 4: dt.datetime(2020, 6, 1)}
    stays = [(10, 1, "CCC_IP", 7), (11, 1, "CCC_OP", None), (12, 2, "ccc_ip", 9), (-5, 3, None, 7), (2**62, 4, "CCC_ED", 7), (13, 99, "CCC_IP", 7), (14, None, "CCC_IP", 7)]
    return small(
        dim_patient=[{"patient_key": k, "patient_name": "DOE, ANN", "date_of_birth": b, "gender": "U" if k == 4 else "F"} for k, b in born.items()],
        dim_drg=[{"drg_key": 7, "drg_type": "MS", "drg_code": "001"}],
        dim_encounter=[{"encounter_key": e, "patient_key": p, "source_product": s, "ms_drg_key": d, "admission_date": dt.datetime(2020, 6, 1, 23),
                        "discharge_date": dt.datetime(2020, 6, 3)} for e, p, s, d in stays],
        dim_diagnosis=[{"diagnosis_key": 1, "code": "V3000", "code_system_key": 1}], dim_code_system=[{"code_system_key": 1, "code_system_desc": "ICD-9-CM"}],
        rel_encounter_diagnosis=[{"encounter_key": e, "diagnosis_key": 1, "diagnosis_sequence": 1} for e in (10, 10, 12, 77)],
        rel_encounter_procedure=[{"encounter_key": 11, "procedure_key": 5, "procedure_sequence": 2}])


def test_release_and_side_tables(spark, root, scratch):
    db, codes = f"release_{uuid.uuid4().hex[:8]}", Pseudonyms(spark, SECRET)
    released = deidentified_encounters(spark, root, SECRET, db)
    assert released.columns == ["encounter_code", "patient_code", "admission_year", "age", "gender", "setting", "msdrg", "los"]
    back = released.withColumn("e", codes.key("encounter_code", "encounter")).withColumn("p", codes.key("patient_code", "patient"))
    assert {tuple(r)[2:] for r in back.collect()} == {
        (2020, 89, "F", "I", "001", 2, 10, 1), (2020, 89, "F", "O", None, 2, 11, 1), (2020, 89, "F", None, None, 2, 12, 2),
        (2020, None, "F", None, "001", 2, -5, 3), (2020, 0, "U", None, "001", 2, 2**62, 4), (2020, None, None, "I", "001", 2, 13, 99),
        (2020, None, None, "I", "001", 2, 14, None)}
    diagnoses = spark.table(f"{db}.diagnoses").withColumn("encounter_code", codes.key("encounter_code", "encounter"))
    assert sorted(map(tuple, diagnoses.collect())) == [(10, "V3000", "ICD-9-CM", 1)] * 2 + [(12, "V3000", "ICD-9-CM", 1)]
    procedures = spark.table(f"{db}.procedures").withColumn("encounter_code", codes.key("encounter_code", "encounter"))
    assert [tuple(r) for r in procedures.collect()] == [(11, None, None, 2)]


def test_ages_above_89_are_one_group(spark, small):
    root = small(dim_patient=[{"patient_key": k, "date_of_birth": dt.datetime(2020 - k, 1, 1)} for k in (88, 89, 90, 110)],
                 dim_encounter=[{"encounter_key": k, "patient_key": k, "admission_date": dt.datetime(2020, 5, 1)} for k in (88, 89, 90, 110)])
    assert sorted(r.age for r in deidentified_encounters(spark, root, database=f"release_{uuid.uuid4().hex[:8]}").collect()) == [88, 89, 90, 90]


def test_codes_depend_on_the_secret_alone_and_plans_hide_it(spark):
    keys = spark.range(-500, 500)
    codes = Pseudonyms(spark, SECRET)
    coded = keys.select("id", codes.code("id", "encounter").alias("e"), codes.code("id", "patient").alias("p"))
    found = coded.collect()
    assert len({r.e for r in found} | {r.p for r in found}) == 2000 and {len(r.e) for r in found} == {32}
    again = keys.select(Pseudonyms(spark, SECRET).code("id", "encounter").alias("e"), Pseudonyms(spark, SECRET + "!").code("id", "encounter").alias("other")).collect()
    assert {r.e for r in again} == {r.e for r in found} and not {r.other for r in again} & {r.e for r in found}
    plan = coded._jdf.queryExecution().toString() + coded._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    import hashlib

    own = hashlib.blake2b(b"encounter", key=hashlib.sha256(SECRET.encode()).digest(), digest_size=32).digest()
    assert SECRET not in plan and own.hex() not in plan.lower() and str(list(own))[1:20] not in plan


def test_whole_tables_are_released_alike_in_every_run(spark):
    db = f"release_{uuid.uuid4().hex[:8]}"
    first = sorted(map(str, deidentified_encounters(spark, data_dir("odd"), database=db).collect()))
    assert first == sorted(map(str, deidentified_encounters(spark, data_dir("odd"), database=db).collect()))
    assert len(first) == spark.read.parquet(f"{data_dir('odd')}/dim_encounter.parquet").count()
