-- Reference SQL (DuckDB) for message quality summary, over the tables registered as views.
WITH m AS (
  SELECT kafka_partition, msg_offset, broker_ts, decode(value) AS txt,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT' THEN decode(value)::JSON END AS j
  FROM study_messages
), f AS (
  SELECT *,
         j ->> '$."Image Index"' AS image_index, j ->> '$."Follow-up #"' AS follow_up,
         j ->> '$."Patient ID"' AS patient_id, j ->> '$."Patient Name"' AS patient_name,
         CASE WHEN json_type(j, '$."Patient Age"') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$."Patient Age"' AS INTEGER) END AS patient_age,
         j ->> '$."Patient Sex"' AS patient_sex, j ->> '$."hdfs_path"' AS image_path,
         CASE WHEN j IS NULL THEN txt END AS corrupt_record, j IS NULL AS malformed,
         date_trunc('second', timezone('UTC', broker_ts)) AS ingested_at
  FROM m
)
SELECT field, n, (SELECT count(*) FROM f) AS total FROM (
  SELECT 'Image Index' AS field, count(*) FILTER (WHERE image_index IS NULL) AS n FROM f
  UNION ALL SELECT 'Follow-up #', count(*) FILTER (WHERE follow_up IS NULL) FROM f
  UNION ALL SELECT 'Patient ID', count(*) FILTER (WHERE patient_id IS NULL) FROM f
  UNION ALL SELECT 'Patient Name', count(*) FILTER (WHERE patient_name IS NULL) FROM f
  UNION ALL SELECT 'Patient Age', count(*) FILTER (WHERE patient_age IS NULL) FROM f
  UNION ALL SELECT 'Patient Sex', count(*) FILTER (WHERE patient_sex IS NULL) FROM f
  UNION ALL SELECT 'hdfs_path', count(*) FILTER (WHERE image_path IS NULL) FROM f
  UNION ALL SELECT 'corrupt', count(*) FILTER (WHERE malformed) FROM f
)
