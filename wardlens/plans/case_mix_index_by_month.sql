-- Per discharge month: stays, those with a weight in force at discharge, and their mean weight.
WITH stays AS (
  SELECT e.encounter_key, e.discharge_date, d.drg_code
  FROM dim_encounter e LEFT JOIN dim_drg d ON e.ms_drg_key = d.drg_key
  WHERE e.source_product = 'CCC_IP' AND e.discharge_date IS NOT NULL),
ranked AS (
  SELECT s.*, w.relative_weight AS weight,
         row_number() OVER (PARTITION BY s.encounter_key
                            ORDER BY w.effective_from DESC NULLS LAST, w.drg_weight_key DESC) AS n
  FROM stays s LEFT JOIN ms_drg_weight w ON s.drg_code = w.drg_code AND w.effective_from <= s.discharge_date)
SELECT CAST(date_trunc('month', timezone('UTC', discharge_date)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS stays,
       CAST(count(*) FILTER (weight IS NOT NULL AND NOT isnan(weight)) AS BIGINT) AS weighted_stays,
       avg(weight) FILTER (NOT isnan(weight)) AS case_mix_index
FROM ranked WHERE n = 1 GROUP BY 1
