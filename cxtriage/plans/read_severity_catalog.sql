-- Reference SQL (DuckDB) for read severity catalog, over the tables registered as views.
SELECT disease, arg_max_null(severity_level, row_no) AS severity_level, arg_max_null(severity_name, row_no) AS severity_name,
       arg_max_null(description, row_no) AS description
FROM severity_catalog GROUP BY disease
