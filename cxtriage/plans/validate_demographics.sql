-- Reference SQL (DuckDB) for validate demographics, over the tables registered as views.
WITH u AS (SELECT DISTINCT ON (request_id) * FROM upload_requests ORDER BY request_id)
SELECT request_id, nullif(patient_id, '') AS patient_id, nullif(patient_name, '') AS patient_name,
       CASE WHEN nullif(patient_id, '') IS NULL AND nullif(patient_name, '') IS NULL THEN 'no_patient'
            WHEN patient_age IS NOT NULL AND patient_age NOT BETWEEN 0 AND 150 THEN 'bad_age'
            WHEN NOT (patient_sex IS NULL OR patient_sex IN ('M', 'F', '')) THEN 'bad_sex'
            WHEN follow_up < 0 THEN 'bad_follow_up' END AS reason,
       reason IS NULL AS valid
FROM u
