-- Encounters with both diagnoses of a pair, and how much that exceeds chance.
WITH coded AS (
  SELECT DISTINCT b.encounter_key, s.code_system_desc AS code_system, d.code
  FROM rel_encounter_diagnosis b
  JOIN dim_diagnosis d ON b.diagnosis_key = d.diagnosis_key
  JOIN dim_code_system s ON d.code_system_key = s.code_system_key
  WHERE d.code IS NOT NULL AND s.code_system_desc IS NOT NULL),
single AS (SELECT code_system, code, count(*) AS n FROM coded GROUP BY ALL),
pairs AS (
  SELECT a.code_system AS code_system_a, a.code AS code_a, b.code_system AS code_system_b, b.code AS code_b, count(*) AS encounters
  FROM coded a JOIN coded b ON a.encounter_key = b.encounter_key AND (a.code_system, a.code) < (b.code_system, b.code)
  GROUP BY ALL)
SELECT p.code_system_a, p.code_a, p.code_system_b, p.code_b, CAST(p.encounters AS BIGINT) AS encounters,
       CAST(p.encounters AS DOUBLE) * (SELECT count(DISTINCT encounter_key) FROM coded) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p
JOIN single a ON p.code_system_a = a.code_system AND p.code_a = a.code
JOIN single b ON p.code_system_b = b.code_system AND p.code_b = b.code
