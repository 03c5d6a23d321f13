-- Reference SQL (DuckDB) for study scoring batch, over the tables registered as views.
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
),
latest AS (
  SELECT image_path AS lp, arg_max_null(model_version, scored_at) AS model_version, arg_max_null(probs, scored_at) AS probs,
         arg_max_null(error, scored_at) AS error
  FROM score_vectors GROUP BY image_path
), scored AS (
  SELECT row_number() OVER () AS rid, f.*, l.model_version,
         CASE WHEN l.lp IS NOT NULL THEN l.probs END AS probs,
         CASE WHEN l.lp IS NULL THEN NULL ELSE l.error END AS error,
         CASE WHEN f.image_path IS NULL THEN 'no image path' ELSE 'no model output' END AS missing
  FROM f LEFT JOIN latest l ON f.image_path = l.lp
),
cat AS (
  SELECT disease, arg_max_null(severity_level, row_no) AS lvl, arg_max_null(severity_name, row_no) AS nm,
         arg_max_null(description, row_no) AS ds
  FROM severity_catalog GROUP BY disease
), labels AS (SELECT DISTINCT model_version, slot, label FROM model_labels),
kept AS (
  SELECT sv.rid, l.label AS disease, sv.p AS probability, coalesce(c.lvl, 0) AS severity_level,
         coalesce(c.nm, 'Không xác định') AS severity_name, coalesce(c.ds, '') AS description, sv.slot
  FROM (SELECT rid, model_version, unnest(probs)::DOUBLE AS p, unnest(range(len(probs))) AS slot FROM scored WHERE probs IS NOT NULL AND error IS NULL) sv
  JOIN labels l ON l.model_version = sv.model_version AND l.slot = sv.slot
  LEFT JOIN cat c ON c.disease = l.label
  WHERE l.label <> '' AND NOT isnan(sv.p) AND sv.p >= 0.65
), agg AS (
  SELECT rid, list({'disease': disease, 'probability': probability, 'severity_level': severity_level,
                    'severity_name': severity_name, 'description': description}
                   ORDER BY severity_level DESC, probability DESC, slot) AS fl
  FROM kept GROUP BY rid
), findings AS (
  SELECT s.rid,
         CASE WHEN s.probs IS NULL OR s.error IS NOT NULL THEN
                [{'disease': 'Error', 'probability': 0.0, 'severity_level': -1, 'severity_name': 'Lỗi',
                  'description': 'Ảnh chưa có kết quả: ' || coalesce(s.error, s.missing)}]
              WHEN agg.fl IS NULL THEN
                [{'disease': 'No Finding', 'probability': 1.0, 'severity_level': 0, 'severity_name': 'Bình thường',
                  'description': 'Không phát hiện bất thường'}]
              ELSE agg.fl END AS findings
  FROM scored s LEFT JOIN agg USING (rid)
)
SELECT kafka_partition, msg_offset, ingested_at, image_index,
       CASE WHEN regexp_full_match(follow_up, '[0-9]+') THEN TRY_CAST(follow_up AS INTEGER) END AS follow_up,
       patient_id, patient_name, patient_age, patient_sex, image_path, fd.findings
FROM scored s JOIN findings fd USING (rid)
