-- The 20 most recorded diagnosis pairs with exact row counts.
SELECT s.code_system_desc AS code_system, d.code, CAST(count(*) AS BIGINT) AS rows_estimate
FROM rel_encounter_diagnosis b
LEFT JOIN dim_diagnosis d ON b.diagnosis_key = d.diagnosis_key
LEFT JOIN dim_code_system s ON d.code_system_key = s.code_system_key
GROUP BY s.code_system_desc, d.code
ORDER BY rows_estimate DESC, code_system ASC NULLS FIRST, code ASC NULLS FIRST
LIMIT 20
