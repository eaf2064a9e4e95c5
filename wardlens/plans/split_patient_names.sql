-- Last and first name split at commas, outer Unicode white space stripped.
WITH p AS (SELECT patient_key, string_split(patient_name, ',') AS parts FROM dim_patient)
SELECT patient_key,
       coalesce(regexp_replace(parts[1], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS last_name,
       coalesce(regexp_replace(parts[2], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS first_name
FROM p
