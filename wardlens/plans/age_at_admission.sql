-- Completed years from the UTC birth date to the UTC admission date.
WITH x AS (
  SELECT e.encounter_key, CAST(timezone('UTC', e.admission_date) AS DATE) AS a,
         CAST(timezone('UTC', p.date_of_birth) AS DATE) AS b
  FROM dim_encounter e JOIN dim_patient p ON e.patient_key = p.patient_key)
SELECT encounter_key,
       CAST(CASE WHEN a IS NULL OR b IS NULL THEN NULL
                 ELSE year(a) - year(b)
                   - CASE WHEN month(a) * 100 + day(a) < month(b) * 100 + day(b) THEN 1 ELSE 0 END END
            AS INTEGER) AS age
FROM x
