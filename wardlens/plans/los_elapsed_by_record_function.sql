-- Elapsed length of stay: complete 24-hour periods, truncated toward zero, at least 1.
SELECT CAST(encounter_key AS VARCHAR) AS encounter_id,
       CAST(greatest(1, coalesce(CAST(trunc((epoch_ms(discharge_date) - epoch_ms(admission_date)) / 86400000.0) AS BIGINT), 1)) AS INTEGER) AS los
FROM dim_encounter
