-- Encounters and distinct patients per gender and ten-year age band at admission.
WITH x AS (
  SELECT e.patient_key, p.gender, CAST(timezone('UTC', e.admission_date) AS DATE) AS a,
         CAST(timezone('UTC', p.date_of_birth) AS DATE) AS b
  FROM dim_encounter e JOIN dim_patient p ON e.patient_key = p.patient_key),
y AS (
  SELECT patient_key, gender,
         CASE WHEN a IS NULL OR b IS NULL THEN NULL
              ELSE year(a) - year(b)
                - CASE WHEN month(a) * 100 + day(a) < month(b) * 100 + day(b) THEN 1 ELSE 0 END END AS age
  FROM x)
SELECT gender, CAST(floor(age / 10.0) * 10 AS INTEGER) AS age_band, CAST(count(*) AS BIGINT) AS encounters,
       CAST(count(DISTINCT patient_key) AS BIGINT) AS patients
FROM y GROUP BY 1, 2
