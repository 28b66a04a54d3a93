-- Tables and type names per column name.
SELECT column_name AS col_name, count(DISTINCT table_name) AS n_table, count(DISTINCT data_type) AS n_class,
       string_agg(DISTINCT data_type, ', ' ORDER BY data_type) AS classes
FROM ($catalog_columns) GROUP BY 1 ORDER BY n_table DESC, col_name
