-- Smallest primary (code, code_system), NULLs first, and the number of primary rows.
WITH p AS (
  SELECT b.encounter_key, d.code, s.code_system_desc AS code_system,
         row_number() OVER (PARTITION BY b.encounter_key
                            ORDER BY d.code ASC NULLS FIRST, s.code_system_desc ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY b.encounter_key) AS n
  FROM rel_encounter_diagnosis b
  LEFT JOIN dim_diagnosis d ON b.diagnosis_key = d.diagnosis_key
  LEFT JOIN dim_code_system s ON d.code_system_key = s.code_system_key
  WHERE b.diagnosis_sequence = 1)
SELECT CAST(e.encounter_key AS VARCHAR) AS encounter_id, p.code AS primary_code,
       p.code_system AS primary_code_system, CAST(coalesce(p.n, 0) AS INTEGER) AS primary_count
FROM dim_encounter e LEFT JOIN p ON e.encounter_key = p.encounter_key AND p.rn = 1
