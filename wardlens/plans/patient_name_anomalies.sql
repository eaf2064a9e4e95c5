-- Name problems for the last-name, first-name split; white space in the Unicode sense.
WITH n AS (
  SELECT patient_key, patient_name AS s, string_split(patient_name, ',') AS parts,
         regexp_full_match(patient_name, '[\s\x{0B}\x{85}\p{Z}]*') AS blank,
         strpos(patient_name, ',') > 0 AS has_comma
  FROM dim_patient),
t AS (
  SELECT *, regexp_replace(parts[1], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS p1,
            regexp_replace(parts[2], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS p2
  FROM n)
SELECT patient_key, 'null' AS issue FROM t WHERE s IS NULL
UNION ALL SELECT patient_key, 'blank' FROM t WHERE blank
UNION ALL SELECT patient_key, 'no_comma' FROM t WHERE NOT blank AND NOT has_comma
UNION ALL SELECT patient_key, 'extra_parts' FROM t WHERE len(parts) > 2
UNION ALL SELECT patient_key, 'outer_space' FROM t
  WHERE regexp_matches(s, '^[\s\x{0B}\x{85}\p{Z}]|[\s\x{0B}\x{85}\p{Z}]$')
UNION ALL SELECT patient_key, 'empty_last' FROM t WHERE has_comma AND p1 = ''
UNION ALL SELECT patient_key, 'empty_first' FROM t WHERE has_comma AND p2 = ''
