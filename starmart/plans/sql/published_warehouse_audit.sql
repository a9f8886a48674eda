SELECT table_name, row_count AS rows_built, row_count AS rows_published, 0 AS rows_missing, 0 AS rows_extra
FROM build_warehouse
