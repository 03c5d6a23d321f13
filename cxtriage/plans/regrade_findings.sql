-- Reference SQL (DuckDB) for stored findings under the current catalogue, over the tables registered as views.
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
  SELECT object_id, unnest(CASE status WHEN 'object' THEN [j] ELSE j::JSON[] END) AS x,
         unnest(range(1, 1 + CASE status WHEN 'object' THEN 1 ELSE json_array_length(j) END::BIGINT)) AS i
  FROM v WHERE status IN ('array', 'object')
), cat AS (
  SELECT disease, arg_max({l: severity_level, n: severity_name, d: description}, row_no) AS s FROM severity_catalog GROUP BY 1
), g AS (
  SELECT object_id, i, x ->> 'disease' AS disease, TRY_CAST(x ->> 'probability' AS DOUBLE) AS probability,
         coalesce(x ->> 'disease', '') IN ('No Finding', 'Error') AS own, cat.disease IS NOT NULL AS known,
         TRY_CAST(x ->> 'severity_level' AS INTEGER) AS old_level,
         CASE WHEN own THEN old_level WHEN known THEN s.l ELSE 0 END::INTEGER AS severity_level,
         CASE WHEN own THEN x ->> 'severity_name' WHEN known THEN s.n ELSE 'Không xác định' END AS severity_name,
         CASE WHEN own THEN x ->> 'description' WHEN known THEN s.d ELSE '' END AS description
  FROM e LEFT JOIN cat ON cat.disease = x ->> 'disease'
), r AS (
  SELECT object_id,
         list({disease: disease, probability: probability, severity_level: severity_level, severity_name: severity_name,
               description: description} ORDER BY severity_level DESC NULLS LAST, probability DESC NULLS LAST, i) AS findings,
         max(old_level) FILTER (i = 1) AS old_level
  FROM g GROUP BY 1
)
SELECT v.object_id, CASE WHEN status = 'empty' THEN [] ELSE r.findings END AS findings, r.old_level,
       r.findings[1].severity_level AS new_level, r.old_level IS DISTINCT FROM r.findings[1].severity_level AS changed
FROM v LEFT JOIN r USING (object_id)
