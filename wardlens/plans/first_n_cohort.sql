-- The 100,000 smallest encounter keys.
SELECT encounter_key FROM dim_encounter WHERE encounter_key IS NOT NULL
ORDER BY encounter_key LIMIT 100000
