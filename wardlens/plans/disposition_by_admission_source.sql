-- Encounters per (admission source code, discharge disposition code); NULL when unmatched.
SELECT s.admission_source_code AS admission_source, d.disposition_code AS discharge_disposition,
       CAST(count(*) AS BIGINT) AS encounters
FROM dim_encounter e
LEFT JOIN dim_admission_source s ON e.admission_source_key = s.admission_source_key
LEFT JOIN dim_discharge_disposition d ON e.discharge_disposition_key = d.discharge_disposition_key
GROUP BY 1, 2
