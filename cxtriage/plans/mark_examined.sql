-- Reference SQL (DuckDB) for mark examined, over the tables registered as views.
WITH w AS (
  SELECT object_id, arg_max_null(examined, (changed_at, change_id)) AS examined, arg_max_null(changed_at, (changed_at, change_id)) AS at
  FROM examined_changes GROUP BY object_id
)
SELECT w.object_id, w.examined, CASE WHEN w.examined THEN timezone('UTC', w.at) END AS examined_at,
       CASE WHEN p.object_id IS NULL THEN 'not_found'
            WHEN coalesce(p.examined, false) = w.examined THEN 'unchanged' ELSE 'updated' END AS status
FROM w LEFT JOIN predictions p USING (object_id)
