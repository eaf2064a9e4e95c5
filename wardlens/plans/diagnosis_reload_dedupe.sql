-- One row per group of copies, with the earliest load time and the group size.
SELECT encounter_key, diagnosis_key, diagnosis_sequence, poa_key,
       min(loaded_at) AS first_loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM rel_encounter_diagnosis
GROUP BY encounter_key, diagnosis_key, diagnosis_sequence, poa_key
