-- Distinct (code_system, code) pairs of each encounter's matched diagnoses, sorted NULLs first.
WITH pairs AS (
  SELECT DISTINCT b.encounter_key, s.code_system_desc AS code_system, d.code
  FROM rel_encounter_diagnosis b
  JOIN dim_diagnosis d ON b.diagnosis_key = d.diagnosis_key
  LEFT JOIN dim_code_system s ON d.code_system_key = s.code_system_key
  WHERE b.encounter_key IN (SELECT encounter_key FROM dim_encounter))
SELECT CAST(encounter_key AS VARCHAR) AS encounter_id,
       list({'code_system': code_system, 'code': code}
            ORDER BY code_system ASC NULLS FIRST, code ASC NULLS FIRST) AS codes,
       CAST(count(*) AS INTEGER) AS n_codes
FROM pairs GROUP BY encounter_key
