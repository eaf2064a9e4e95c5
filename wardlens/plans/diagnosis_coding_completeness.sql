-- Share of each discharge month's diagnosis rows that had arrived after so many months.
WITH clean AS (
  SELECT encounter_key, min(loaded_at) AS first_loaded_at FROM rel_encounter_diagnosis
  GROUP BY encounter_key, diagnosis_key, diagnosis_sequence, poa_key),
lagged AS (
  SELECT CAST(date_trunc('month', timezone('UTC', e.discharge_date)) AS DATE) AS discharge_month,
         greatest(0, date_diff('month', timezone('UTC', e.discharge_date), timezone('UTC', c.first_loaded_at))) AS lag_months
  FROM clean c JOIN dim_encounter e ON c.encounter_key = e.encounter_key
  WHERE e.discharge_date IS NOT NULL),
per AS (SELECT discharge_month, lag_months, count(*) AS new_rows FROM lagged GROUP BY ALL),
summed AS (
  SELECT *, sum(new_rows) OVER (PARTITION BY discharge_month ORDER BY lag_months) AS so_far,
         sum(new_rows) OVER (PARTITION BY discharge_month) AS everything FROM per)
SELECT discharge_month, CAST(lag_months AS INTEGER) AS lag_months, CAST(new_rows AS BIGINT) AS new_rows,
       CAST(so_far AS BIGINT) AS cumulative_rows, so_far / everything AS completeness
FROM summed
