-- Encounters loaded more than 30 days after they ended; whole days late, truncated.
WITH x AS (
  SELECT encounter_key, coalesce(discharge_date, admission_date) AS ended_at, loaded_at
  FROM dim_encounter)
SELECT encounter_key, ended_at, loaded_at,
       CAST((epoch_us(loaded_at) - epoch_us(ended_at)) // 86400000000 AS INTEGER) AS days_late
FROM x
WHERE ended_at IS NOT NULL AND epoch_us(loaded_at) - epoch_us(ended_at) > 30 * 86400000000
