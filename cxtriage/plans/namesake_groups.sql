-- Reference SQL (DuckDB) for namesake groups, over the tables registered as views.
SELECT lower(patient_name) AS name_key, count(DISTINCT patient_id) AS patients,
       list_sort(list_distinct(list(patient_id))) AS patient_ids,
       arg_min_null(patient_id, (TRY_CAST(created_at AS TIMESTAMP) IS NULL, TRY_CAST(created_at AS TIMESTAMP), patient_id)) AS oldest_id
FROM patients GROUP BY 1 HAVING count(DISTINCT patient_id) >= 2
