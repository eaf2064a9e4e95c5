-- Diagnosis rows in the ICD version that does not fit the admission date (cutover 2015-10-01 UTC).
SELECT e.encounter_key, e.admission_date, CAST(count(*) AS BIGINT) AS n_mismatched
FROM rel_encounter_diagnosis b
JOIN dim_encounter e ON b.encounter_key = e.encounter_key
JOIN dim_diagnosis d ON b.diagnosis_key = d.diagnosis_key
JOIN dim_code_system s ON d.code_system_key = s.code_system_key
WHERE e.admission_date IS NOT NULL
  AND ((s.code_system_desc = 'ICD-9-CM' AND e.admission_date >= TIMESTAMPTZ '2015-10-01 00:00:00+00')
    OR (s.code_system_desc = 'ICD-10-CM' AND e.admission_date < TIMESTAMPTZ '2015-10-01 00:00:00+00'))
GROUP BY e.encounter_key, e.admission_date
