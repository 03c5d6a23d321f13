-- Reference SQL (DuckDB) for delete patients, over the tables registered as views.
SELECT r.request_id, r.patient_id, (SELECT count(*) FROM patients p WHERE p.patient_id = r.patient_id) AS deleted
FROM registry_requests r WHERE action = 'delete'
