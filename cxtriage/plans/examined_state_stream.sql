-- Reference SQL (DuckDB) for examined state stream, over the tables registered as views.
SELECT object_id, arg_max_null(examined, (changed_at, change_id)) AS examined,
       CASE WHEN arg_max_null(examined, (changed_at, change_id)) THEN timezone('UTC', max(changed_at)) END AS examined_at,
       count(*) AS changes
FROM examined_changes GROUP BY object_id
