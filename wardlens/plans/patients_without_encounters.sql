-- Patients no encounter refers to.
SELECT patient_key FROM dim_patient p
WHERE NOT EXISTS (SELECT 1 FROM dim_encounter e WHERE e.patient_key = p.patient_key)
