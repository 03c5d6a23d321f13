-- Reference SQL (DuckDB) for register patients, over the tables registered as views.
WITH c AS (
  SELECT *,
         nullif(patient_id, '') IS NULL OR nullif(patient_name, '') IS NULL
         OR (patient_age IS NOT NULL AND patient_age NOT BETWEEN 0 AND 150)
         OR NOT (patient_sex IS NULL OR patient_sex IN ('M', 'F', '')) AS bad
  FROM registry_requests WHERE action = 'create'
), f AS (SELECT patient_id, arg_min_null(request_id, (received_at, request_id)) AS first_req FROM c WHERE NOT bad GROUP BY 1)
SELECT c.request_id, c.patient_id,
       CASE WHEN bad THEN 'invalid'
            WHEN c.patient_id IN (SELECT patient_id FROM patients) THEN 'exists'
            WHEN c.request_id <> f.first_req THEN 'duplicate' ELSE 'created' END AS status
FROM c LEFT JOIN f USING (patient_id)
