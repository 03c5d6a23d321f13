-- Reference SQL (DuckDB) for validate image files, over the tables registered as views.
WITH x AS (
  SELECT path, length, lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\.[^.]*)$', 1)) AS ext, content,
         hex(content) AS hx
  FROM xray_files
), d AS (
  SELECT *,
         CASE WHEN substr(hx, 1, 16) = '89504E470D0A1A0A' AND length(hx) >= 48 AND substr(hx, 25, 8) = '49484452'
              THEN ('0x' || substr(hx, 33, 8))::BIGINT
              WHEN substr(hx, 1, 4) = 'FFD8' THEN ('0x' || substr(hx, strpos(hx, 'FFC0') + 14, 4))::BIGINT END AS width,
         CASE WHEN substr(hx, 1, 16) = '89504E470D0A1A0A' AND length(hx) >= 48 AND substr(hx, 25, 8) = '49484452'
              THEN ('0x' || substr(hx, 41, 8))::BIGINT
              WHEN substr(hx, 1, 4) = 'FFD8' THEN ('0x' || substr(hx, strpos(hx, 'FFC0') + 10, 4))::BIGINT END AS height
  FROM x
)
SELECT path, width::INTEGER AS width, height::INTEGER AS height,
       CASE WHEN length > 10485760 THEN 'too_large'
            WHEN ext NOT IN ('.png', '.jpg', '.jpeg') THEN 'bad_extension'
            WHEN width IS NULL OR height IS NULL OR width < 224 OR height < 224 THEN 'bad_dimensions' END AS reject_reason,
       reject_reason IS NULL AS valid
FROM d
