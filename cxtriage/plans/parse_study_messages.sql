-- Reference SQL (DuckDB) for parse study messages, over the tables registered as views.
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
SELECT kafka_partition, msg_offset, ingested_at, image_index, follow_up, patient_id, patient_name, patient_age,
       patient_sex, image_path, corrupt_record
FROM f
