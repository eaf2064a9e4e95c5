-- Share of an encounter's diagnoses present on admission ('Y') and its band.
WITH t AS (
  SELECT b.encounter_key, count(*) AS n, count(*) FILTER (WHERE p.poa_code = 'Y') AS y
  FROM rel_encounter_diagnosis b LEFT JOIN dim_poa p ON b.poa_key = p.poa_key
  GROUP BY b.encounter_key),
x AS (
  SELECT CAST(e.encounter_key AS VARCHAR) AS encounter_id, CAST(coalesce(t.n, 0) AS INTEGER) AS n_diagnoses,
         CASE WHEN coalesce(t.n, 0) > 0 THEN 100.0 * t.y / t.n END AS poa_pct
  FROM dim_encounter e LEFT JOIN t ON e.encounter_key = t.encounter_key)
SELECT encounter_id, n_diagnoses, CAST(poa_pct AS DOUBLE) AS poa_pct,
       CASE WHEN poa_pct IS NULL THEN NULL WHEN poa_pct <= 0 THEN 'Empty' WHEN poa_pct < 20 THEN 'Low'
            WHEN poa_pct < 95 THEN 'Normal' ELSE 'Full' END AS band
FROM x
