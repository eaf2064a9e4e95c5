-- Rows, NULL values and unmatched values of every key column that points to another table.
WITH refs AS (
  SELECT 'dim_encounter.patient_key' AS reference, f.patient_key IS NULL AS is_null,
         f.patient_key IS NOT NULL AND t.patient_key IS NULL AS unmatched
  FROM dim_encounter f LEFT JOIN dim_patient t ON f.patient_key = t.patient_key
  UNION ALL SELECT 'dim_encounter.admission_source_key', f.admission_source_key IS NULL,
         f.admission_source_key IS NOT NULL AND t.admission_source_key IS NULL
  FROM dim_encounter f LEFT JOIN dim_admission_source t ON f.admission_source_key = t.admission_source_key
  UNION ALL SELECT 'dim_encounter.discharge_disposition_key', f.discharge_disposition_key IS NULL,
         f.discharge_disposition_key IS NOT NULL AND t.discharge_disposition_key IS NULL
  FROM dim_encounter f LEFT JOIN dim_discharge_disposition t ON f.discharge_disposition_key = t.discharge_disposition_key
  UNION ALL SELECT 'dim_encounter.ms_drg_key', f.ms_drg_key IS NULL, f.ms_drg_key IS NOT NULL AND t.drg_key IS NULL
  FROM dim_encounter f LEFT JOIN dim_drg t ON f.ms_drg_key = t.drg_key
  UNION ALL SELECT 'dim_encounter.apr_drg_key', f.apr_drg_key IS NULL, f.apr_drg_key IS NOT NULL AND t.drg_key IS NULL
  FROM dim_encounter f LEFT JOIN dim_drg t ON f.apr_drg_key = t.drg_key
  UNION ALL SELECT 'rel_encounter_diagnosis.encounter_key', f.encounter_key IS NULL,
         f.encounter_key IS NOT NULL AND t.encounter_key IS NULL
  FROM rel_encounter_diagnosis f LEFT JOIN dim_encounter t ON f.encounter_key = t.encounter_key
  UNION ALL SELECT 'rel_encounter_diagnosis.diagnosis_key', f.diagnosis_key IS NULL,
         f.diagnosis_key IS NOT NULL AND t.diagnosis_key IS NULL
  FROM rel_encounter_diagnosis f LEFT JOIN dim_diagnosis t ON f.diagnosis_key = t.diagnosis_key
  UNION ALL SELECT 'rel_encounter_diagnosis.poa_key', f.poa_key IS NULL, f.poa_key IS NOT NULL AND t.poa_key IS NULL
  FROM rel_encounter_diagnosis f LEFT JOIN dim_poa t ON f.poa_key = t.poa_key
  UNION ALL SELECT 'rel_encounter_procedure.encounter_key', f.encounter_key IS NULL,
         f.encounter_key IS NOT NULL AND t.encounter_key IS NULL
  FROM rel_encounter_procedure f LEFT JOIN dim_encounter t ON f.encounter_key = t.encounter_key
  UNION ALL SELECT 'rel_encounter_procedure.procedure_key', f.procedure_key IS NULL,
         f.procedure_key IS NOT NULL AND t.procedure_key IS NULL
  FROM rel_encounter_procedure f LEFT JOIN dim_procedure t ON f.procedure_key = t.procedure_key
  UNION ALL SELECT 'dim_diagnosis.code_system_key', f.code_system_key IS NULL,
         f.code_system_key IS NOT NULL AND t.code_system_key IS NULL
  FROM dim_diagnosis f LEFT JOIN dim_code_system t ON f.code_system_key = t.code_system_key
  UNION ALL SELECT 'dim_procedure.code_system_key', f.code_system_key IS NULL,
         f.code_system_key IS NOT NULL AND t.code_system_key IS NULL
  FROM dim_procedure f LEFT JOIN dim_code_system t ON f.code_system_key = t.code_system_key
  UNION ALL SELECT 'dim_admission_source.admission_type_key', f.admission_type_key IS NULL,
         f.admission_type_key IS NOT NULL AND t.admission_type_key IS NULL
  FROM dim_admission_source f LEFT JOIN dim_admission_type t ON f.admission_type_key = t.admission_type_key)
SELECT reference, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE is_null) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE unmatched) AS BIGINT) AS n_unmatched
FROM refs GROUP BY reference
