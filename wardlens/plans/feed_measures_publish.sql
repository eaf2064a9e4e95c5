-- Calendar length of stay, procedure rows and liveborn flag of every encounter.
WITH procedures AS (
  SELECT encounter_key, count(*) AS n FROM rel_encounter_procedure GROUP BY encounter_key),
liveborn AS (
  SELECT DISTINCT b.encounter_key
  FROM rel_encounter_diagnosis b
  JOIN dim_diagnosis d ON b.diagnosis_key = d.diagnosis_key
  JOIN dim_code_system s ON d.code_system_key = s.code_system_key
  WHERE b.diagnosis_sequence = 1
    AND (s.code_system_desc, d.code) IN (('ICD-9-CM', 'V3000'), ('ICD-10-CM', 'Z3800')))
SELECT CAST(e.encounter_key AS VARCHAR) AS encounter_id,
       CAST(greatest(1, coalesce(date_diff('day', CAST(timezone('UTC', e.admission_date) AS DATE),
                                                  CAST(timezone('UTC', e.discharge_date) AS DATE)), 1)) AS INTEGER) AS los,
       CAST(coalesce(p.n, 0) AS INTEGER) AS procedure_count,
       l.encounter_key IS NOT NULL AS has_liveborn_diagnosis
FROM dim_encounter e
LEFT JOIN procedures p ON e.encounter_key = p.encounter_key
LEFT JOIN liveborn l ON e.encounter_key = l.encounter_key
