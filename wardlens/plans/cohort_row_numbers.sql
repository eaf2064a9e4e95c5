-- Every encounter key with its position in ascending key order.
SELECT encounter_key, row_number() OVER (ORDER BY encounter_key) AS row_num FROM dim_encounter
