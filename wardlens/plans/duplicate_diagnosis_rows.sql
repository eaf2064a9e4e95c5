-- Complete diagnosis rows occurring at least twice.
SELECT encounter_key, diagnosis_key, diagnosis_sequence, poa_key, loaded_at,
       CAST(count(*) AS BIGINT) AS copies
FROM rel_encounter_diagnosis
GROUP BY ALL HAVING count(*) > 1
