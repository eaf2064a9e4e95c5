-- Encounters per patient key, NULL as its own group.
SELECT patient_key, CAST(count(*) AS BIGINT) AS encounters FROM dim_encounter GROUP BY patient_key
