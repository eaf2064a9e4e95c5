-- Encounters whose sequence-1 rows do not carry exactly one distinct diagnosis key.
WITH p AS (
  SELECT encounter_key, count(*) AS r, count(DISTINCT diagnosis_key) AS c
  FROM rel_encounter_diagnosis WHERE diagnosis_sequence = 1 GROUP BY encounter_key)
SELECT e.encounter_key, CAST(coalesce(p.r, 0) AS BIGINT) AS n_primary_rows,
       CAST(coalesce(p.c, 0) AS BIGINT) AS n_primary_codes
FROM dim_encounter e LEFT JOIN p ON e.encounter_key = p.encounter_key
WHERE coalesce(p.c, 0) <> 1
