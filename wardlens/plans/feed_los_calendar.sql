-- Calendar length of stay of the cohort's encounters (feed dates are UTC dates).
WITH cohort AS (SELECT * FROM dim_encounter ORDER BY encounter_key LIMIT 100000)
SELECT CAST(encounter_key AS VARCHAR) AS encounter_id,
       CAST(greatest(1, coalesce(date_diff('day', CAST(timezone('UTC', admission_date) AS DATE),
                                                  CAST(timezone('UTC', discharge_date) AS DATE)), 1)) AS INTEGER) AS los
FROM cohort
