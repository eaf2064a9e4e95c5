-- Encounters carrying any diagnosis of the default code set (liveborn single and twin codes).
WITH m AS (
  SELECT b.encounter_key, count(*) AS n
  FROM rel_encounter_diagnosis b
  JOIN dim_diagnosis d ON b.diagnosis_key = d.diagnosis_key
  JOIN dim_code_system s ON d.code_system_key = s.code_system_key
  WHERE (s.code_system_desc, d.code) IN (('ICD-9-CM', 'V3000'), ('ICD-9-CM', 'V3001'),
                                         ('ICD-10-CM', 'Z3800'), ('ICD-10-CM', 'Z3801'))
  GROUP BY b.encounter_key)
SELECT CAST(e.encounter_key AS VARCHAR) AS encounter_id, coalesce(m.n, 0) > 0 AS flagged,
       CAST(coalesce(m.n, 0) AS INTEGER) AS matches
FROM dim_encounter e LEFT JOIN m ON e.encounter_key = m.encounter_key
