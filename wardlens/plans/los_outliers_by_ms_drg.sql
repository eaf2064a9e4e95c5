-- Stays longer than the stay at position ceil(9n/10) of their code's n stays sorted by length.
WITH stays AS (
  SELECT e.encounter_key, e.patient_key, d.drg_code AS msdrg,
         CAST(greatest(1, coalesce(date_diff('day', CAST(timezone('UTC', e.admission_date) AS DATE),
                                                    CAST(timezone('UTC', e.discharge_date) AS DATE)), 1)) AS INTEGER) AS los
  FROM dim_encounter e JOIN dim_drg d ON e.ms_drg_key = d.drg_key
  WHERE e.source_product = 'CCC_IP' AND d.drg_code IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY msdrg ORDER BY los) AS place, count(*) OVER (PARTITION BY msdrg) AS n FROM stays),
limits AS (SELECT msdrg, los AS p90_los FROM placed WHERE place = (9 * n + 9) // 10)
SELECT s.encounter_key, s.patient_key, s.msdrg, s.los, l.p90_los
FROM stays s JOIN limits l USING (msdrg) WHERE s.los > l.p90_los
