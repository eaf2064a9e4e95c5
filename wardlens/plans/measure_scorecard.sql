-- All encounter measures side by side.
WITH pc AS (
  SELECT b.encounter_key, count(*) AS n_all,
         count(*) FILTER (WHERE starts_with(s.code_system_desc, 'ICD-9') OR starts_with(s.code_system_desc, 'ICD-10')) AS n_icd
  FROM rel_encounter_procedure b
  LEFT JOIN dim_procedure p ON b.procedure_key = p.procedure_key
  LEFT JOIN dim_code_system s ON p.code_system_key = s.code_system_key
  GROUP BY b.encounter_key),
lb AS (
  SELECT DISTINCT b.encounter_key
  FROM rel_encounter_diagnosis b
  JOIN dim_diagnosis d ON b.diagnosis_key = d.diagnosis_key
  JOIN dim_code_system s ON d.code_system_key = s.code_system_key
  WHERE b.diagnosis_sequence = 1
    AND ((s.code_system_desc = 'ICD-9-CM' AND d.code = 'V3000')
      OR (s.code_system_desc = 'ICD-10-CM' AND d.code = 'Z3800')))
SELECT CAST(e.encounter_key AS VARCHAR) AS encounter_id, CAST(e.patient_key AS VARCHAR) AS patient_id,
       CASE WHEN e.source_product = 'CCC_IP' THEN 'I' WHEN e.source_product = 'CCC_OP' THEN 'O' END AS setting,
       CAST(greatest(1, coalesce(date_diff('day', CAST(timezone('UTC', e.admission_date) AS DATE),
                                                  CAST(timezone('UTC', e.discharge_date) AS DATE)), 1)) AS INTEGER) AS los_calendar,
       CAST(greatest(1, coalesce(CAST(trunc((epoch_ms(e.discharge_date) - epoch_ms(e.admission_date)) / 86400000.0) AS BIGINT), 1)) AS INTEGER) AS los_elapsed,
       CAST(coalesce(pc.n_all, 0) AS INTEGER) AS procedure_count,
       CAST(coalesce(pc.n_icd, 0) AS INTEGER) AS icd_procedure_count,
       lb.encounter_key IS NOT NULL AS has_liveborn_diagnosis
FROM dim_encounter e
LEFT JOIN pc ON e.encounter_key = pc.encounter_key
LEFT JOIN lb ON e.encounter_key = lb.encounter_key
