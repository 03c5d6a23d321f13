-- Reference SQL (DuckDB) for diseases found in the same study, over the tables registered as views.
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
, e AS (
  SELECT *, CASE status WHEN 'object' THEN [j] WHEN 'empty' THEN [] ELSE j::JSON[] END AS fs
  FROM v WHERE status IN ('array', 'object', 'empty')
), s AS (
  SELECT object_id, patient_id, ingested_at,
         list_sort(list_distinct(list_filter([x ->> 'disease' FOR x IN fs], lambda d: d IS NOT NULL AND d <> 'No Finding'))) AS ds,
         coalesce(list_max([TRY_CAST(x ->> 'severity_level' AS INTEGER) FOR x IN fs]), 0) AS lvl
  FROM e WHERE NOT list_contains([coalesce(x ->> 'disease', '') FOR x IN fs], 'Error')
)
, d1 AS (SELECT object_id, unnest(ds) AS disease FROM s)
, c1 AS (SELECT disease, count(*) AS n FROM d1 GROUP BY 1)
, c2 AS (
  SELECT a.disease AS disease_a, b.disease AS disease_b, count(*) AS studies
  FROM d1 a JOIN d1 b ON a.object_id = b.object_id AND a.disease < b.disease GROUP BY 1, 2
)
SELECT disease_a, disease_b, studies, a.n AS studies_a, b.n AS studies_b,
       studies::DOUBLE * (SELECT count(*) FROM s) / (a.n::DOUBLE * b.n) AS lift
FROM c2 JOIN c1 a ON a.disease = disease_a JOIN c1 b ON b.disease = disease_b
