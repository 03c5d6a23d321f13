-- Worklist head: unexamined first, then priority score desc, oldest first.
-- Reference SQL (DuckDB) over the tables registered as views.
WITH p AS (
  SELECT object_id, patient_id, patient_name, examined,
         CASE WHEN regexp_full_match(object_id, '[0-9a-fA-F]{24}')
              THEN ('0x' || substr(object_id, 1, 8))::BIGINT END AS ingest_s,
         predicted_label AS raw,
         CASE WHEN json_valid(regexp_replace(predicted_label, '(:\s*)(NaN|-?Infinity)', '\1null', 'g'))
              THEN regexp_replace(predicted_label, '(:\s*)(NaN|-?Infinity)', '\1null', 'g')::JSON END AS j
  FROM predictions
), d AS (
  SELECT *,
         CASE WHEN json_type(j) = 'ARRAY' THEN j -> 0 WHEN json_type(j) = 'OBJECT' THEN j END AS f,
         CASE WHEN raw IS NULL OR raw = '' THEN 'null'
              WHEN json_type(j) NOT IN ('ARRAY', 'OBJECT') OR j IS NULL THEN 'invalid'
              WHEN json_type(j) = 'ARRAY' AND json_array_length(j) = 0 THEN 'empty'
              ELSE 'ok' END AS status
  FROM p
), prim AS (
  SELECT *,
         CASE WHEN status = 'ok' THEN coalesce(TRY_CAST(f ->> 'severity_level' AS INTEGER), 0) ELSE 0 END AS lvl0,
         CASE WHEN status = 'null' THEN NULL WHEN status = 'invalid' THEN 'Error'
              WHEN status = 'empty' THEN 'No Finding' ELSE coalesce(f ->> 'disease', 'Unknown') END AS disease,
         CASE WHEN status = 'ok' AND isfinite(TRY_CAST(f ->> 'probability' AS DOUBLE))
              THEN TRY_CAST(f ->> 'probability' AS DOUBLE) ELSE 0.0 END AS probability
  FROM d
), chg AS (
  SELECT object_id, arg_max_null(examined, (changed_at, change_id)) AS ex
  FROM examined_changes GROUP BY object_id
), s AS (
  SELECT prim.*, CASE WHEN lvl0 = -1 THEN 0 ELSE lvl0 END AS severity_level,
         coalesce(chg.ex, prim.examined, false) AS ex_now,
         coalesce(epoch(TIMESTAMP '2025-04-01 00:00:00')::BIGINT - ingest_s, 0) AS wait_s
  FROM prim LEFT JOIN chg USING (object_id)
)
SELECT row_number() OVER (ORDER BY ex_now, score DESC, ingest_s ASC NULLS LAST, object_id) :: INTEGER AS position,
       object_id, patient_id, patient_name, disease, severity_level, probability, examined, hours_waiting, priority_score
FROM (
  SELECT * EXCLUDE (examined), ex_now AS examined,
         floor((wait_s + 180) / 360) / 10 AS hours_waiting,
         floor((72000 * severity_level + wait_s + 36) / 72) / 100 AS priority_score,
         floor((72000 * severity_level + wait_s + 36) / 72) AS score
  FROM s
)
ORDER BY position
LIMIT 100
