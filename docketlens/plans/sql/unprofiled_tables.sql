-- Tables without table statistics and their sorted column names.
SELECT table_name, string_agg(DISTINCT column_name, ', ' ORDER BY column_name) AS cols
FROM ($column_actions) WHERE n_rows IS NULL GROUP BY 1
