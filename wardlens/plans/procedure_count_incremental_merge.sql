-- After all loads: procedure rows per distinct encounter key of the bridge.
SELECT encounter_key, CAST(count(*) AS BIGINT) AS procedure_rows
FROM rel_encounter_procedure GROUP BY encounter_key
