-- One document per patient with encounters sorted by admission (NULL first), then key.
SELECT e.patient_key, CAST(count(*) AS INTEGER) AS n_encounters,
       list({'encounter_key': e.encounter_key, 'admission_date': e.admission_date,
             'discharge_date': e.discharge_date}
            ORDER BY e.admission_date ASC NULLS FIRST, e.encounter_key ASC) AS encounters
FROM dim_encounter e
WHERE e.patient_key IN (SELECT patient_key FROM dim_patient)
GROUP BY e.patient_key
