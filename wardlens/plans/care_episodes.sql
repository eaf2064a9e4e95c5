-- Episodes: a new one starts unless admission is at most 24 hours after the latest earlier end.
WITH r AS (
  SELECT encounter_key, patient_key, admission_date AS a,
         greatest(admission_date, coalesce(discharge_date, admission_date)) AS e
  FROM dim_encounter WHERE patient_key IS NOT NULL AND admission_date IS NOT NULL),
f AS (
  SELECT *, max(e) OVER (PARTITION BY patient_key ORDER BY a, encounter_key
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end,
         row_number() OVER (PARTITION BY patient_key ORDER BY a, encounter_key) AS pos
  FROM r),
g AS (
  SELECT *, CASE WHEN prev_end IS NULL OR a > prev_end + INTERVAL 24 HOUR THEN 1 ELSE 0 END AS is_new FROM f),
h AS (
  SELECT *, sum(is_new) OVER (PARTITION BY patient_key ORDER BY a, encounter_key
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM g)
SELECT encounter_key, patient_key,
       first_value(encounter_key) OVER (PARTITION BY patient_key, ep ORDER BY a, encounter_key) AS episode_key,
       CAST(row_number() OVER (PARTITION BY patient_key, ep ORDER BY a, encounter_key) AS INTEGER) AS episode_seq
FROM h
