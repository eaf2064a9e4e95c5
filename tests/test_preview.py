"""The patient preview: five different patients, values as the full split gives them."""

from tests.conftest import data_dir
from wardlens.plans.patients import patient_preview, split_patient_names


def test_preview_rows_are_real_patients(spark):
    root = data_dir("odd")
    rows = patient_preview(spark, root).collect()
    assert len(rows) == 5 and len({r["patient_id"] for r in rows}) == 5
    full = {str(r["patient_key"]): (r["last_name"], r["first_name"])
            for r in split_patient_names(spark, root).collect()}
    births = {str(r["patient_key"]): r["date_of_birth"]
              for r in spark.read.parquet(f"{root}/dim_patient.parquet").collect()}
    for r in rows:
        assert full[r["patient_id"]] == (r["last_name"], r["first_name"])
        assert births[r["patient_id"]] == r["dateof_birth"]
