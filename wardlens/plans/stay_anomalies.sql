-- Missing admission, missing discharge, or discharge before admission; one row per issue.
SELECT encounter_key, 'missing_admission' AS issue FROM dim_encounter WHERE admission_date IS NULL
UNION ALL SELECT encounter_key, 'missing_discharge' FROM dim_encounter WHERE discharge_date IS NULL
UNION ALL SELECT encounter_key, 'discharge_before_admission' FROM dim_encounter
  WHERE discharge_date < admission_date
