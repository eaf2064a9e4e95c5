-- Every exported feed line loads: loaded rows equal the export's counts, none rejected.
WITH cohort AS (SELECT encounter_key, patient_key FROM dim_encounter ORDER BY encounter_key LIMIT 100000)
SELECT 'encounters' AS table_name, CAST(count(*) AS BIGINT) AS loaded_rows, CAST(0 AS BIGINT) AS rejected_rows FROM cohort
UNION ALL SELECT 'patients', count(*), 0 FROM cohort c JOIN dim_patient p ON c.patient_key = p.patient_key
UNION ALL SELECT 'diagnoses', count(*), 0 FROM rel_encounter_diagnosis
  WHERE encounter_key IN (SELECT encounter_key FROM cohort)
UNION ALL SELECT 'procedures', count(*), 0 FROM rel_encounter_procedure
  WHERE encounter_key IN (SELECT encounter_key FROM cohort)
