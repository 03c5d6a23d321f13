-- Reference SQL (DuckDB) for list patients, over the tables registered as views.
WITH hits AS (
  SELECT patient_id, patient_name, created_at FROM patients
  WHERE contains(lower(upper(patient_name)), lower(upper('nguyễn')))
), pg AS (
  SELECT row_number() OVER (ORDER BY TRY_CAST(created_at AS TIMESTAMP) DESC NULLS LAST, patient_id, patient_name)::INTEGER AS position, *
  FROM hits
)
SELECT position, patient_id, patient_name, created_at,
       (SELECT count(*) FROM predictions p WHERE p.patient_id = pg.patient_id) AS total_predictions,
       (SELECT count(*) FROM hits) AS total
FROM pg WHERE position <= 50
