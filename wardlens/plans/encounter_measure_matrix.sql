-- Every encounter paired with every named measure and its value.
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
      OR (s.code_system_desc = 'ICD-10-CM' AND d.code = 'Z3800'))),
card AS (
  SELECT CAST(e.encounter_key AS VARCHAR) AS encounter_id,
         greatest(1, coalesce(date_diff('day', CAST(timezone('UTC', e.admission_date) AS DATE),
                                               CAST(timezone('UTC', e.discharge_date) AS DATE)), 1)) AS los_calendar,
         greatest(1, coalesce(CAST(trunc((epoch_ms(e.discharge_date) - epoch_ms(e.admission_date)) / 86400000.0) AS BIGINT), 1)) AS los_elapsed,
         coalesce(pc.n_all, 0) AS procedure_count, coalesce(pc.n_icd, 0) AS icd_procedure_count,
         CASE WHEN lb.encounter_key IS NOT NULL THEN 1 ELSE 0 END AS liveborn
  FROM dim_encounter e
  LEFT JOIN pc ON e.encounter_key = pc.encounter_key
  LEFT JOIN lb ON e.encounter_key = lb.encounter_key)
SELECT encounter_id, measure, CAST(value AS INTEGER) AS value
FROM card UNPIVOT (value FOR measure IN (los_calendar, los_elapsed, procedure_count, icd_procedure_count, liveborn))
