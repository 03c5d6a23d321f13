-- Reference SQL (DuckDB) for caption preview, over the tables registered as views.
WITH c AS (
  SELECT line_no, value::JSON AS j FROM caption_lines WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
  ORDER BY line_no LIMIT 5
)
SELECT line_no, j ->> 'image_id' AS image_id, j ->> 'hdfs_path' AS hdfs_path, j ->> 'caption' AS caption, x.content
FROM c LEFT JOIN xray_files x ON x.path = c.j ->> 'hdfs_path'
