-- Data rows of each cohort feed (100,000 smallest encounter keys).
WITH cohort AS (SELECT encounter_key, patient_key FROM dim_encounter ORDER BY encounter_key LIMIT 100000)
SELECT 'encounters' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM cohort
UNION ALL SELECT 'patients', count(*) FROM cohort c JOIN dim_patient p ON c.patient_key = p.patient_key
UNION ALL SELECT 'diagnoses', count(*) FROM rel_encounter_diagnosis
  WHERE encounter_key IN (SELECT encounter_key FROM cohort)
UNION ALL SELECT 'procedures', count(*) FROM rel_encounter_procedure
  WHERE encounter_key IN (SELECT encounter_key FROM cohort)
