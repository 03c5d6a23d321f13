-- Reference SQL (DuckDB) for patient study counts, over the tables registered as views.
SELECT r.patient_id, (SELECT count(*) FROM predictions p WHERE p.patient_id = r.patient_id) AS total_predictions
FROM (SELECT DISTINCT patient_id FROM patients) r
