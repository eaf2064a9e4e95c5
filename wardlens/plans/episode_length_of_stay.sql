-- Per care episode: encounters, first admission, latest end and calendar days crossed (at least 1).
WITH r AS (
  SELECT encounter_key, patient_key, admission_date AS a,
         greatest(admission_date, coalesce(discharge_date, admission_date)) AS e
  FROM dim_encounter WHERE patient_key IS NOT NULL AND admission_date IS NOT NULL),
f AS (
  SELECT *, max(e) OVER (PARTITION BY patient_key ORDER BY a, encounter_key
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM r),
g AS (SELECT *, CASE WHEN prev_end IS NULL OR a > prev_end + INTERVAL 24 HOUR THEN 1 ELSE 0 END AS is_new FROM f),
h AS (SELECT *, sum(is_new) OVER (PARTITION BY patient_key ORDER BY a, encounter_key
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM g),
k AS (SELECT *, first_value(encounter_key) OVER (PARTITION BY patient_key, ep ORDER BY a, encounter_key) AS episode_key FROM h)
SELECT episode_key, patient_key, CAST(count(*) AS INTEGER) AS encounters, min(a) AS episode_start,
       max(e) AS episode_end,
       CAST(greatest(1, date_diff('day', CAST(timezone('UTC', min(a)) AS DATE), CAST(timezone('UTC', max(e)) AS DATE))) AS INTEGER) AS calendar_days
FROM k GROUP BY episode_key, patient_key
