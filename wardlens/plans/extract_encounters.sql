-- Encounter feed rows of the 100,000-key cohort.
WITH cohort AS (SELECT * FROM dim_encounter ORDER BY encounter_key LIMIT 100000)
SELECT CAST(e.encounter_key AS VARCHAR) AS encounter_id, CAST(e.patient_key AS VARCHAR) AS patient_id,
       strftime(CAST(timezone('UTC', e.admission_date) AS DATE), '%Y-%m-%d') AS admission_datetime,
       strftime(CAST(timezone('UTC', e.discharge_date) AS DATE), '%Y-%m-%d') AS discharge_datetime,
       CASE WHEN e.source_product = 'CCC_OP' THEN 'O' WHEN e.source_product = 'CCC_IP' THEN 'I' END
         AS inpatient_outpatient_flag,
       src.admission_source_code AS admission_source, typ.admission_type_code AS admission_type,
       dd.disposition_code AS discharge_disposition, ms.drg_code AS msdrg, apr.drg_code AS aprdrg
FROM cohort e
LEFT JOIN dim_admission_source src ON e.admission_source_key = src.admission_source_key
LEFT JOIN dim_admission_type typ ON src.admission_type_key = typ.admission_type_key
LEFT JOIN dim_discharge_disposition dd ON e.discharge_disposition_key = dd.discharge_disposition_key
LEFT JOIN dim_drg ms ON e.ms_drg_key = ms.drg_key
LEFT JOIN dim_drg apr ON e.apr_drg_key = apr.drg_key
