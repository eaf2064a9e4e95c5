-- Inpatient stays and calendar length of stay per MS-DRG code (NULL group for none).
WITH s AS (
  SELECT d.drg_code AS msdrg,
         greatest(1, coalesce(date_diff('day', CAST(timezone('UTC', e.admission_date) AS DATE),
                                               CAST(timezone('UTC', e.discharge_date) AS DATE)), 1)) AS los
  FROM dim_encounter e LEFT JOIN dim_drg d ON e.ms_drg_key = d.drg_key
  WHERE e.source_product = 'CCC_IP')
SELECT msdrg, CAST(count(*) AS BIGINT) AS stays, avg(los) AS mean_los,
       CAST(max(los) AS INTEGER) AS max_los, CAST(sum(los) AS BIGINT) AS total_los
FROM s GROUP BY msdrg
