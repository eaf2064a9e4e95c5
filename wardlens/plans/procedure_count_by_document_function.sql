-- Procedure rows per encounter in any code system, repeats counted, 0 when none.
SELECT CAST(e.encounter_key AS VARCHAR) AS encounter_id,
       CAST(coalesce(c.n, 0) AS INTEGER) AS procedure_count
FROM dim_encounter e
LEFT JOIN (SELECT encounter_key, count(*) AS n FROM rel_encounter_procedure GROUP BY encounter_key) c
  ON e.encounter_key = c.encounter_key
