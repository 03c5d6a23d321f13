-- Reference SQL (DuckDB) for manifest backfill, over the tables registered as views.
WITH m AS (
  SELECT *, 'batch_' || printf('%03d', (row_number() OVER (ORDER BY line_no) - 1) // 5 + 1) AS batch
  FROM image_manifest
), e AS (
  SELECT m.*, coalesce(m.image_index <> '' AND x.path IS NOT NULL, false) AS present
  FROM m LEFT JOIN (SELECT DISTINCT path FROM xray_files) x
    ON x.path = 'file:/srv/intake/manifest-images/' || m.image_index
)
SELECT line_no, image_index, batch, present AS "exists",
       CASE WHEN present THEN 'hdfs://imgstore:8020/radiology/cxr/' || batch || '/' || image_index END AS stored_path,
       present AS published
FROM e
