-- Row count of every warehouse table.
SELECT 'dim_encounter' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_encounter
UNION ALL SELECT 'dim_patient', count(*) FROM dim_patient
UNION ALL SELECT 'rel_encounter_diagnosis', count(*) FROM rel_encounter_diagnosis
UNION ALL SELECT 'rel_encounter_procedure', count(*) FROM rel_encounter_procedure
UNION ALL SELECT 'dim_diagnosis', count(*) FROM dim_diagnosis
UNION ALL SELECT 'dim_procedure', count(*) FROM dim_procedure
UNION ALL SELECT 'dim_code_system', count(*) FROM dim_code_system
UNION ALL SELECT 'dim_poa', count(*) FROM dim_poa
UNION ALL SELECT 'dim_admission_source', count(*) FROM dim_admission_source
UNION ALL SELECT 'dim_admission_type', count(*) FROM dim_admission_type
UNION ALL SELECT 'dim_discharge_disposition', count(*) FROM dim_discharge_disposition
UNION ALL SELECT 'dim_drg', count(*) FROM dim_drg
