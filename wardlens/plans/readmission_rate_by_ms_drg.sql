-- 30-day readmission rate of inpatient index stays per MS-DRG code.
WITH s AS (
  SELECT encounter_key, patient_key, admission_date, discharge_date, ms_drg_key FROM dim_encounter
  WHERE source_product = 'CCC_IP' AND patient_key IS NOT NULL AND admission_date IS NOT NULL
    AND discharge_date IS NOT NULL),
r AS (
  SELECT DISTINCT i.encounter_key
  FROM s i JOIN s x ON i.patient_key = x.patient_key AND x.encounter_key <> i.encounter_key
   AND x.admission_date > i.discharge_date AND x.admission_date <= i.discharge_date + INTERVAL 30 DAY)
SELECT d.drg_code AS msdrg, CAST(count(*) AS BIGINT) AS index_stays,
       CAST(count(r.encounter_key) AS BIGINT) AS readmitted,
       count(r.encounter_key) / count(*) AS readmission_rate
FROM s LEFT JOIN r ON s.encounter_key = r.encounter_key LEFT JOIN dim_drg d ON s.ms_drg_key = d.drg_key
GROUP BY d.drg_code
