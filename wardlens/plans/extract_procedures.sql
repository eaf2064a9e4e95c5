-- Procedure feed rows of cohort encounters, repeats kept, unmatched lookups NULL.
WITH cohort AS (SELECT encounter_key FROM dim_encounter ORDER BY encounter_key LIMIT 100000)
SELECT CAST(b.encounter_key AS VARCHAR) AS encounter_id, p.code, s.code_system_desc AS code_system,
       b.procedure_sequence AS sequence
FROM rel_encounter_procedure b
LEFT JOIN dim_procedure p ON b.procedure_key = p.procedure_key
LEFT JOIN dim_code_system s ON p.code_system_key = s.code_system_key
WHERE b.encounter_key IN (SELECT encounter_key FROM cohort)
