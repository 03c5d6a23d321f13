-- Reference SQL (DuckDB) for approx distinct patients, over the tables registered as views.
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
)
SELECT severity_level, count(*) AS studies, count(DISTINCT nullif(patient_id, ''))::DOUBLE AS distinct_patients
FROM v GROUP BY severity_level
