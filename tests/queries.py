"""The query functions under test, by name."""

from wardlens.plans import casemix as CM
from wardlens.plans import comorbidity as CO
from wardlens.plans import extracts as X
from wardlens.plans import feeds as FD
from wardlens.plans import incremental as INC
from wardlens.plans import jobs as J
from wardlens.plans import measures as M
from wardlens.plans import patients as P
from wardlens.plans import quality as Q
from wardlens.plans import scorecard as C
from wardlens.plans import stays as T
from wardlens.plans import summaries as S

QUERIES = {
    "los_calendar_job": J.los_calendar_job,
    "los_elapsed_job": J.los_elapsed_job,
    "procedure_count_job": J.procedure_count_job,
    "los_elapsed_by_record_function": J.los_elapsed_by_record_function,
    "procedure_count_by_document_function": J.procedure_count_by_document_function,
    "procedure_documents": M.procedure_documents,
    "diagnosis_documents": M.diagnosis_documents,
    "icd10_diagnosis_documents": M.icd10_diagnosis_documents,
    "liveborn_diagnosis": M.liveborn_diagnosis,
    "liveborn_female_18_30": M.liveborn_female_18_30,
    "icd_procedure_count": M.icd_procedure_count,
    "icd_procedure_count_top100": M.icd_procedure_count_top100,
    "first_n_cohort": X.first_n_cohort,
    "cohort_row_numbers": X.cohort_row_numbers,
    "extract_encounters": X.extract_encounters,
    "extract_patients": X.extract_patients,
    "extract_patients_distinct": X.extract_patients_distinct,
    "extract_diagnoses": X.extract_diagnoses,
    "extract_procedures": X.extract_procedures,
}

ORDERED = {"icd_procedure_count_top100"}

QUERIES.update({
    "unmatched_lookup_counts": Q.unmatched_lookup_counts,
    "orphan_bridge_rows": Q.orphan_bridge_rows,
    "duplicate_diagnosis_rows": Q.duplicate_diagnosis_rows,
    "stay_anomalies": Q.stay_anomalies,
    "patient_name_anomalies": Q.patient_name_anomalies,
    "icd_version_mismatch": Q.icd_version_mismatch,
    "primary_diagnosis_anomalies": Q.primary_diagnosis_anomalies,
    "late_loaded_encounters": Q.late_loaded_encounters,
    "patients_without_encounters": Q.patients_without_encounters,
    "table_row_counts": Q.table_row_counts,
    "encounters_per_patient": Q.encounters_per_patient,
    "diagnosis_code_frequency": S.diagnosis_code_frequency,
    "procedure_code_frequency": S.procedure_code_frequency,
    "approx_top_diagnosis_codes": S.approx_top_diagnosis_codes,
    "disposition_by_admission_source": S.disposition_by_admission_source,
    "top_primary_diagnoses_by_year": S.top_primary_diagnoses_by_year,
    "los_by_ms_drg": S.los_by_ms_drg,
    "monthly_admissions_by_setting": S.monthly_admissions_by_setting,
    "liveborn_by_month": S.liveborn_by_month,
    "encounters_by_age_band_gender": S.encounters_by_age_band_gender,
    "age_at_admission": P.age_at_admission,
    "split_patient_names": P.split_patient_names,
    "duplicate_patient_candidates": P.duplicate_patient_candidates,
    "patient_encounter_history": P.patient_encounter_history,
    "measure_scorecard": C.measure_scorecard,
    "encounter_measure_matrix": C.encounter_measure_matrix,
    "poa_share_band": C.poa_share_band,
    "diagnosis_flag_by_code_set": C.diagnosis_flag_by_code_set,
    "primary_diagnosis": C.primary_diagnosis,
    "encounter_distinct_codes": C.encounter_distinct_codes,
    "newborn_without_liveborn_code": C.newborn_without_liveborn_code,
    "readmissions_30day": T.readmissions_30day,
    "care_episodes": T.care_episodes,
    "overlapping_stays": T.overlapping_stays,
    "readmission_rate_by_ms_drg": T.readmission_rate_by_ms_drg,
    "episode_length_of_stay": T.episode_length_of_stay,
    "inpatient_midnight_census": T.inpatient_midnight_census,
    "warehouse_feed_export": FD.warehouse_feed_export,
    "feed_table_load": FD.feed_table_load,
    "feed_los_calendar": FD.feed_los_calendar,
    "feed_measures_publish": FD.feed_measures_publish,
    "case_mix_index_by_month": CM.case_mix_index_by_month,
    "los_outliers_by_ms_drg": CM.los_outliers_by_ms_drg,
    "diagnosis_coding_completeness": Q.diagnosis_coding_completeness,
    "comorbidity_pairs": CO.comorbidity_pairs,
    "los_incremental_merge": INC.los_incremental_merge,
    "procedure_count_incremental_merge": INC.procedure_count_incremental_merge,
    "diagnosis_reload_dedupe": INC.diagnosis_reload_dedupe,
})
