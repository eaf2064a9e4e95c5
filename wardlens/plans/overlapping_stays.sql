-- Pairs of one patient's inpatient stays that overlap; shared time in hours.
WITH s AS (
  SELECT encounter_key, patient_key, admission_date AS a, discharge_date AS d FROM dim_encounter
  WHERE source_product = 'CCC_IP' AND patient_key IS NOT NULL AND admission_date IS NOT NULL
    AND discharge_date IS NOT NULL AND discharge_date >= admission_date)
SELECT x.patient_key, x.encounter_key AS first_key, y.encounter_key AS second_key,
       (epoch_us(least(x.d, y.d)) - epoch_us(greatest(x.a, y.a))) / 3600000000.0 AS overlap_hours
FROM s x JOIN s y ON x.patient_key = y.patient_key AND x.encounter_key < y.encounter_key
WHERE x.a < y.d AND y.a < x.d
