-- ICD-9/ICD-10 procedure rows per encounter (code system prefix, case-sensitive), 0 when none.
WITH c AS (
  SELECT b.encounter_key, count(*) AS n
  FROM rel_encounter_procedure b
  JOIN dim_procedure p ON b.procedure_key = p.procedure_key
  JOIN dim_code_system s ON p.code_system_key = s.code_system_key
  WHERE starts_with(s.code_system_desc, 'ICD-9') OR starts_with(s.code_system_desc, 'ICD-10')
  GROUP BY b.encounter_key)
SELECT CAST(e.encounter_key AS VARCHAR) AS encounter_id, CAST(coalesce(c.n, 0) AS INTEGER) AS procedure_count
FROM dim_encounter e LEFT JOIN c ON e.encounter_key = c.encounter_key
