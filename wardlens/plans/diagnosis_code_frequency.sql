-- Rows and distinct encounters per (code_system, code) of the diagnosis bridge; NULLs form groups.
SELECT s.code_system_desc AS code_system, d.code, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT b.encounter_key) AS BIGINT) AS n_encounters
FROM rel_encounter_diagnosis b
LEFT JOIN dim_diagnosis d ON b.diagnosis_key = d.diagnosis_key
LEFT JOIN dim_code_system s ON d.code_system_key = s.code_system_key
GROUP BY s.code_system_desc, d.code
