-- Reference SQL (DuckDB) for list image files, over the tables registered as views.
SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS file_name,
       lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\.[^.]*)$', 1)) AS extension, length, timezone('UTC', modification_time) AS modification_time
FROM xray_files
