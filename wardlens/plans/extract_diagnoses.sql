-- Diagnosis feed rows of cohort encounters, repeats kept, unmatched lookups NULL.
WITH cohort AS (SELECT encounter_key FROM dim_encounter ORDER BY encounter_key LIMIT 100000)
SELECT CAST(b.encounter_key AS VARCHAR) AS encounter_id, d.code, s.code_system_desc AS code_system,
       b.diagnosis_sequence AS sequence, p.poa_code AS present_on_admission
FROM rel_encounter_diagnosis b
LEFT JOIN dim_diagnosis d ON b.diagnosis_key = d.diagnosis_key
LEFT JOIN dim_code_system s ON d.code_system_key = s.code_system_key
LEFT JOIN dim_poa p ON b.poa_key = p.poa_key
WHERE b.encounter_key IN (SELECT encounter_key FROM cohort)
