-- Reference SQL (DuckDB) for curate predictions, over the tables registered as views.
WITH p AS (
  SELECT *,
         CASE WHEN regexp_full_match(object_id, '[0-9a-fA-F]{24}')
              THEN make_timestamp(('0x' || substr(object_id, 1, 8))::BIGINT * 1000000) END AS ingested_at,
         CASE WHEN json_valid(regexp_replace(predicted_label, '(:\s*)(NaN|-?Infinity)', '\1null', 'g'))
              THEN regexp_replace(predicted_label, '(:\s*)(NaN|-?Infinity)', '\1null', 'g')::JSON END AS j
  FROM predictions
), d AS (
  SELECT *,
         CASE json_type(j) WHEN 'ARRAY' THEN j -> 0 WHEN 'OBJECT' THEN j END AS f,
         CASE WHEN predicted_label IS NULL OR predicted_label = '' THEN 'null'
              WHEN j IS NULL OR json_type(j) NOT IN ('ARRAY', 'OBJECT') THEN 'invalid'
              WHEN json_type(j) = 'ARRAY' AND json_array_length(j) = 0 THEN 'empty'
              WHEN json_type(j) = 'OBJECT' THEN 'object' ELSE 'array' END AS status
  FROM p
), v AS (
  SELECT *,
         CASE WHEN status IN ('array', 'object')
              THEN CASE WHEN coalesce(TRY_CAST(f ->> 'severity_level' AS INTEGER), 0) = -1 THEN 0
                        ELSE coalesce(TRY_CAST(f ->> 'severity_level' AS INTEGER), 0) END
              ELSE 0 END AS severity_level,
         CASE WHEN status = 'null' THEN NULL WHEN status = 'invalid' THEN 'Error'
              WHEN status = 'empty' THEN 'No Finding' ELSE coalesce(f ->> 'disease', 'Unknown') END AS disease,
         CASE WHEN status IN ('array', 'object') THEN coalesce(TRY_CAST(f ->> 'severity_level' AS INTEGER), 0) END AS dash_level,
         CASE WHEN status IN ('array', 'object') THEN coalesce(f ->> 'disease', 'Unknown') END AS dash_disease
  FROM d
), chg AS (
  SELECT object_id, arg_max_null(examined, (changed_at, change_id)) AS c_ex, timezone('UTC', arg_max_null(changed_at, (changed_at, change_id))) AS c_at
  FROM examined_changes GROUP BY object_id
), s AS (
  SELECT v.*, CASE WHEN chg.object_id IS NOT NULL THEN chg.c_ex ELSE coalesce(v.examined, false) END AS ex_now,
         CASE WHEN chg.object_id IS NOT NULL THEN CASE WHEN chg.c_ex THEN chg.c_at END
              ELSE TRY_CAST(v.examined_at AS TIMESTAMP) END AS ex_at
  FROM v LEFT JOIN chg USING (object_id)
)

SELECT object_id, ingested_at, ingested_at::DATE AS ingest_date, image_index,
       CASE WHEN regexp_full_match(follow_up, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(follow_up) AS INTEGER) END AS follow_up,
       patient_id, patient_name, patient_age, patient_sex, hdfs_path, CASE WHEN status = 'array' OR status = 'empty' THEN json_transform(j, '[{"disease":"VARCHAR","probability":"DOUBLE","severity_level":"INTEGER","severity_name":"VARCHAR","description":"VARCHAR"}]')
              WHEN status = 'object' THEN [json_transform(j, '{"disease":"VARCHAR","probability":"DOUBLE","severity_level":"INTEGER","severity_name":"VARCHAR","description":"VARCHAR"}')] END AS findings, status AS label_status,
       CASE WHEN status IN ('array', 'object') THEN f ->> 'disease' END AS primary_disease,
       CASE WHEN status IN ('array', 'object') THEN TRY_CAST(f ->> 'severity_level' AS INTEGER) END AS primary_level,
       CASE WHEN status IN ('array', 'object') THEN TRY_CAST(f ->> 'probability' AS DOUBLE) END AS primary_probability,
       ex_now AS examined, ex_at AS examined_at
FROM s
