-- Reference SQL (DuckDB) for fetch study images, over the tables registered as views.
WITH s AS (
  SELECT object_id, hdfs_path,
         regexp_replace(regexp_replace(hdfs_path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', ''), '^file:', '') AS image_path
  FROM predictions
), f AS (
  SELECT regexp_replace(regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', ''), '^file:', '') AS fp, length, content
  FROM xray_files
)
SELECT object_id, image_path,
       CASE WHEN hdfs_path IS NULL OR hdfs_path = '' THEN 'no_path' WHEN f.fp IS NULL THEN 'missing'
            WHEN f.length = 0 THEN 'unreadable' ELSE 'found' END AS status,
       CASE WHEN hdfs_path IS NULL OR hdfs_path = '' THEN NULL ELSE f.length END AS length,
       CASE WHEN hdfs_path IS NULL OR hdfs_path = '' THEN NULL ELSE f.content END AS content
FROM s LEFT JOIN f ON s.image_path = f.fp AND NOT (s.hdfs_path IS NULL OR s.hdfs_path = '')
