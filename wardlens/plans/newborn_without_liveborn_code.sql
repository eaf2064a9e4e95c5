-- Encounters admitted on the patient's UTC birth date lacking a liveborn primary code.
WITH births AS (
  SELECT e.encounter_key, e.patient_key, e.admission_date
  FROM dim_encounter e JOIN dim_patient p ON e.patient_key = p.patient_key
  WHERE CAST(timezone('UTC', e.admission_date) AS DATE) = CAST(timezone('UTC', p.date_of_birth) AS DATE)),
prim AS (
  SELECT b.encounter_key, d.code, s.code_system_desc AS code_system
  FROM rel_encounter_diagnosis b
  LEFT JOIN dim_diagnosis d ON b.diagnosis_key = d.diagnosis_key
  LEFT JOIN dim_code_system s ON d.code_system_key = s.code_system_key
  WHERE b.diagnosis_sequence = 1),
per AS (
  SELECT encounter_key,
         count(*) FILTER (WHERE (code_system = 'ICD-9-CM' AND code = 'V3000')
                             OR (code_system = 'ICD-10-CM' AND code = 'Z3800')) AS hits,
         list(DISTINCT code ORDER BY code) FILTER (WHERE code IS NOT NULL) AS codes
  FROM prim GROUP BY encounter_key)
SELECT b.encounter_key, b.patient_key, b.admission_date,
       coalesce(per.codes, CAST([] AS VARCHAR[])) AS primary_codes
FROM births b LEFT JOIN per ON b.encounter_key = per.encounter_key
WHERE coalesce(per.hits, 0) = 0
