-- Whether each table has a docket column (not docket_entry) and an otn column.
SELECT table_name,
       max(CASE WHEN contains(replace(column_name, 'docket_entry', ''), 'docket') THEN 1 ELSE 0 END) AS docket_number,
       max(CASE WHEN column_name = 'otn' THEN 1 ELSE 0 END) AS otn,
       max(CASE WHEN contains(replace(column_name, 'docket_entry', ''), 'docket') THEN 1 ELSE 0 END)
         + max(CASE WHEN column_name = 'otn' THEN 1 ELSE 0 END) AS total
FROM ($catalog_columns) GROUP BY 1 ORDER BY total DESC, table_name
