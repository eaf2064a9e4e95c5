-- Admissions per UTC month and setting, with mean elapsed length of stay.
SELECT CAST(date_trunc('month', CAST(timezone('UTC', admission_date) AS DATE)) AS DATE) AS month,
       CASE WHEN source_product = 'CCC_IP' THEN 'I' WHEN source_product = 'CCC_OP' THEN 'O' END AS setting,
       CAST(count(*) AS BIGINT) AS admissions,
       avg(greatest(1, coalesce(CAST(trunc((epoch_ms(discharge_date) - epoch_ms(admission_date)) / 86400000.0) AS BIGINT), 1))) AS mean_los
FROM dim_encounter WHERE admission_date IS NOT NULL
GROUP BY 1, 2
