-- Bridge rows whose encounter is missing from the encounter table, per source and key.
SELECT 'diagnosis' AS source, encounter_key, CAST(count(*) AS BIGINT) AS n_rows
FROM rel_encounter_diagnosis WHERE encounter_key NOT IN (SELECT encounter_key FROM dim_encounter)
GROUP BY encounter_key
UNION ALL
SELECT 'procedure', encounter_key, CAST(count(*) AS BIGINT)
FROM rel_encounter_procedure WHERE encounter_key NOT IN (SELECT encounter_key FROM dim_encounter)
GROUP BY encounter_key
