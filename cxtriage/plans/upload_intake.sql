-- Reference SQL (DuckDB) for upload intake, over the tables registered as views.
WITH u AS (SELECT DISTINCT ON (request_id) * FROM upload_requests ORDER BY request_id),
x AS (
  SELECT path, length, hex(content) AS hx FROM xray_files
), d AS (
  SELECT path, length,
         CASE WHEN substr(hx, 1, 16) = '89504E470D0A1A0A' AND length(hx) >= 48 AND substr(hx, 25, 8) = '49484452'
              THEN ('0x' || substr(hx, 33, 8))::BIGINT
              WHEN substr(hx, 1, 4) = 'FFD8' THEN ('0x' || substr(hx, strpos(hx, 'FFC0') + 14, 4))::BIGINT END AS width,
         CASE WHEN substr(hx, 1, 16) = '89504E470D0A1A0A' AND length(hx) >= 48 AND substr(hx, 25, 8) = '49484452'
              THEN ('0x' || substr(hx, 41, 8))::BIGINT
              WHEN substr(hx, 1, 4) = 'FFD8' THEN ('0x' || substr(hx, strpos(hx, 'FFC0') + 10, 4))::BIGINT END AS height
  FROM x
), s AS (
  SELECT u.*,
         CASE WHEN nullif(u.patient_id, '') IS NULL AND nullif(u.patient_name, '') IS NULL THEN 'no_patient'
              WHEN u.patient_age IS NOT NULL AND u.patient_age NOT BETWEEN 0 AND 150 THEN 'bad_age'
              WHEN NOT (u.patient_sex IS NULL OR u.patient_sex IN ('M', 'F', '')) THEN 'bad_sex'
              WHEN u.follow_up < 0 THEN 'bad_follow_up'
              WHEN d.path IS NULL THEN 'missing_file'
              WHEN d.length > 10485760 THEN 'too_large'
              WHEN lower(regexp_extract(regexp_extract(u.filename, '([^/]*)$', 1), '(\.[^.]*)$', 1)) NOT IN ('.png', '.jpg', '.jpeg') THEN 'bad_extension'
              WHEN u.content_type IS NULL OR u.content_type NOT IN ('image/png', 'image/jpeg') THEN 'bad_mime'
              WHEN d.width IS NULL OR d.height IS NULL OR d.width < 224 OR d.height < 224 THEN 'bad_dimensions' END AS reject_reason
  FROM u LEFT JOIN d ON u.staged_path = d.path
)
, r AS (
  SELECT lower(upper(patient_name)) AS k,
         arg_min_null(patient_id, (TRY_CAST(created_at AS TIMESTAMP) IS NULL, TRY_CAST(created_at AS TIMESTAMP), patient_id)) AS pid
  FROM patients GROUP BY 1
)
SELECT request_id, reject_reason IS NULL AS accepted, reject_reason,
       CASE WHEN reject_reason IS NULL THEN coalesce(nullif(s.patient_id, ''), r.pid,
            'P' || upper(substr(sha256(lower(s.patient_name)), 1, 20))) END AS patient_id,
       coalesce(reject_reason IS NULL AND nullif(s.patient_id, '') IS NULL AND r.pid IS NULL, false) AS patient_created
FROM s LEFT JOIN r ON lower(upper(s.patient_name)) = r.k AND nullif(s.patient_id, '') IS NULL
