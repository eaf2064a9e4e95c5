-- Inpatient stays in house at each UTC midnight (admission <= midnight < discharge),
-- for every day from the first counted day to the last change.
WITH s AS (
  SELECT admission_date AS a, discharge_date AS d FROM dim_encounter
  WHERE source_product = 'CCC_IP' AND patient_key IS NOT NULL AND admission_date IS NOT NULL
    AND discharge_date IS NOT NULL AND discharge_date >= admission_date),
ev AS (
  SELECT CAST(ceil(epoch_us(a) / 86400000000.0) AS BIGINT) AS first_day,
         CAST(ceil(epoch_us(d) / 86400000000.0) AS BIGINT) AS end_day FROM s),
span AS (SELECT min(least(first_day, end_day)) AS lo, max(greatest(first_day, end_day)) AS hi FROM ev),
days AS (SELECT range AS day FROM span, range(span.lo, span.hi + 1))
SELECT CAST(to_days(CAST(days.day AS INTEGER)) + DATE '1970-01-01' AS DATE) AS day,
       CAST(count(ev.first_day) AS BIGINT) AS inpatients
FROM days LEFT JOIN ev ON ev.first_day <= days.day AND days.day < ev.end_day
GROUP BY days.day
