-- Ten most frequent primary diagnosis codes per UTC admission year, by distinct encounters.
WITH c AS (
  SELECT year(timezone('UTC', e.admission_date)) AS year, s.code_system_desc AS code_system, d.code,
         count(DISTINCT b.encounter_key) AS encounters
  FROM rel_encounter_diagnosis b
  JOIN dim_encounter e ON b.encounter_key = e.encounter_key
  JOIN dim_diagnosis d ON b.diagnosis_key = d.diagnosis_key
  LEFT JOIN dim_code_system s ON d.code_system_key = s.code_system_key
  WHERE b.diagnosis_sequence = 1 AND e.admission_date IS NOT NULL AND d.code IS NOT NULL
  GROUP BY 1, 2, 3),
r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY encounters DESC,
                               code_system ASC NULLS FIRST, code ASC NULLS FIRST) AS rank
  FROM c)
SELECT CAST(year AS INTEGER) AS year, CAST(rank AS INTEGER) AS rank, code_system, code,
       CAST(encounters AS BIGINT) AS encounters
FROM r WHERE rank <= 10
