-- Patient feed rows: one per cohort encounter with a matching patient.
WITH cohort AS (SELECT * FROM dim_encounter ORDER BY encounter_key LIMIT 100000),
parts AS (
  SELECT p.*, string_split(p.patient_name, ',') AS parts
  FROM cohort e JOIN dim_patient p ON e.patient_key = p.patient_key)
SELECT CAST(patient_key AS VARCHAR) AS patient_id,
       coalesce(regexp_replace(parts[2], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS first_name,
       coalesce(regexp_replace(parts[1], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS last_name,
       strftime(CAST(timezone('UTC', date_of_birth) AS DATE), '%Y-%m-%d') AS dateof_birth,
       CASE WHEN gender = 'U' THEN 'UN' ELSE gender END AS gender
FROM parts
