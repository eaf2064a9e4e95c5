-- After both loads the table equals the calendar length of stay of every encounter.
SELECT CAST(encounter_key AS VARCHAR) AS encounter_id,
       CAST(greatest(1, coalesce(date_diff('day', CAST(timezone('UTC', admission_date) AS DATE),
                                                  CAST(timezone('UTC', discharge_date) AS DATE)), 1)) AS INTEGER) AS los
FROM dim_encounter
