-- Liveborn flag for encounters of female patients aged 18 to 30 (completed years on UTC dates).
WITH hits AS (
  SELECT DISTINCT b.encounter_key
  FROM rel_encounter_diagnosis b
  JOIN dim_diagnosis d ON b.diagnosis_key = d.diagnosis_key
  JOIN dim_code_system s ON d.code_system_key = s.code_system_key
  WHERE b.diagnosis_sequence = 1
    AND ((s.code_system_desc = 'ICD-9-CM' AND d.code = 'V3000')
      OR (s.code_system_desc = 'ICD-10-CM' AND d.code = 'Z3800'))),
dated AS (
  SELECT e.encounter_key, e.patient_key, e.admission_date,
         CAST(timezone('UTC', e.admission_date) AS DATE) AS a
  FROM dim_encounter e WHERE e.admission_date IS NOT NULL),
aged AS (
  SELECT x.encounter_key, x.admission_date,
         year(x.a) - year(b)
                - CASE WHEN month(x.a) * 100 + day(x.a) < month(b) * 100 + day(b) THEN 1 ELSE 0 END AS age
  FROM dated x
  JOIN (SELECT patient_key, CAST(timezone('UTC', date_of_birth) AS DATE) AS b
        FROM dim_patient WHERE gender = 'F' AND date_of_birth IS NOT NULL) p
    ON x.patient_key = p.patient_key),
chosen AS (SELECT DISTINCT encounter_key, admission_date FROM aged WHERE age BETWEEN 18 AND 30)
SELECT CAST(c.encounter_key AS VARCHAR) AS encounter_id, c.admission_date AS admission_datetime,
       h.encounter_key IS NOT NULL AS has_liveborn_diagnosis
FROM chosen c LEFT JOIN hits h ON c.encounter_key = h.encounter_key
