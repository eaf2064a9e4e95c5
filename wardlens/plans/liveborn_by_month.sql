-- Liveborn encounters per UTC admission month.
WITH hits AS (
  SELECT DISTINCT b.encounter_key
  FROM rel_encounter_diagnosis b
  JOIN dim_diagnosis d ON b.diagnosis_key = d.diagnosis_key
  JOIN dim_code_system s ON d.code_system_key = s.code_system_key
  WHERE b.diagnosis_sequence = 1
    AND ((s.code_system_desc = 'ICD-9-CM' AND d.code = 'V3000')
      OR (s.code_system_desc = 'ICD-10-CM' AND d.code = 'Z3800')))
SELECT CAST(date_trunc('month', CAST(timezone('UTC', e.admission_date) AS DATE)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS births
FROM dim_encounter e JOIN hits h ON e.encounter_key = h.encounter_key
WHERE e.admission_date IS NOT NULL
GROUP BY 1
