-- One document per encounter: its procedures as (code, code_system), sorted, NULL when none.
WITH coded AS (
  SELECT b.encounter_key, p.code, s.code_system_desc AS code_system
  FROM rel_encounter_procedure b
  LEFT JOIN dim_procedure p ON b.procedure_key = p.procedure_key
  LEFT JOIN dim_code_system s ON p.code_system_key = s.code_system_key),
grouped AS (
  SELECT encounter_key,
         list({'code': code, 'code_system': code_system}
              ORDER BY code NULLS FIRST, code_system NULLS FIRST) AS procedures
  FROM coded GROUP BY encounter_key)
SELECT CAST(e.encounter_key AS VARCHAR) AS encounter_id, g.procedures
FROM dim_encounter e LEFT JOIN grouped g ON e.encounter_key = g.encounter_key
