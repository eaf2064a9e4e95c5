-- Patients sharing normalised last and first name and birth date with another patient.
WITH p AS (SELECT patient_key, date_of_birth, string_split(patient_name, ',') AS parts
           FROM dim_patient WHERE date_of_birth IS NOT NULL),
n AS (
  SELECT patient_key, date_of_birth,
         lower(regexp_replace(coalesce(regexp_replace(parts[1], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), ''),
                              '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS l,
         lower(regexp_replace(coalesce(regexp_replace(parts[2], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), ''),
                              '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS f
  FROM p),
g AS (
  SELECT patient_key, min(patient_key) OVER w AS group_key, count(*) OVER w AS group_size
  FROM n WHERE l <> '' OR f <> ''
  WINDOW w AS (PARTITION BY l, f, date_of_birth))
SELECT patient_key, group_key, CAST(group_size AS INTEGER) AS group_size FROM g WHERE group_size >= 2
