-- One document per encounter: admission time and diagnoses sorted by sequence, code,
-- code system and POA code (NULLs first); NULL list when the encounter has none.
WITH coded AS (
  SELECT b.encounter_key, d.code, s.code_system_desc AS code_system,
         b.diagnosis_sequence AS sequence, p.poa_code AS present_on_admission
  FROM rel_encounter_diagnosis b
  LEFT JOIN dim_diagnosis d ON b.diagnosis_key = d.diagnosis_key
  LEFT JOIN dim_code_system s ON d.code_system_key = s.code_system_key
  LEFT JOIN dim_poa p ON b.poa_key = p.poa_key),
grouped AS (
  SELECT encounter_key,
         list({'code': code, 'code_system': code_system, 'sequence': sequence,
               'present_on_admission': present_on_admission}
              ORDER BY sequence NULLS FIRST, code NULLS FIRST, code_system NULLS FIRST,
                       present_on_admission NULLS FIRST) AS diagnoses
  FROM coded GROUP BY encounter_key)
SELECT CAST(e.encounter_key AS VARCHAR) AS encounter_id, e.admission_date AS admission_datetime,
       g.diagnoses
FROM dim_encounter e LEFT JOIN grouped g ON e.encounter_key = g.encounter_key
