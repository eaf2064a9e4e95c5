-- Inpatient stays with another inpatient admission of the patient in (discharge, discharge + 30 days].
WITH s AS (
  SELECT encounter_key, patient_key, admission_date, discharge_date FROM dim_encounter
  WHERE source_product = 'CCC_IP' AND patient_key IS NOT NULL AND admission_date IS NOT NULL
    AND discharge_date IS NOT NULL),
c AS (
  SELECT i.encounter_key, r.encounter_key AS nxt,
         row_number() OVER (PARTITION BY i.encounter_key ORDER BY r.admission_date, r.encounter_key) AS rn
  FROM s i JOIN s r ON i.patient_key = r.patient_key AND r.encounter_key <> i.encounter_key
   AND r.admission_date > i.discharge_date AND r.admission_date <= i.discharge_date + INTERVAL 30 DAY)
SELECT s.encounter_key, s.patient_key, c.nxt IS NOT NULL AS readmitted, c.nxt AS next_encounter_key
FROM s LEFT JOIN c ON s.encounter_key = c.encounter_key AND c.rn = 1
