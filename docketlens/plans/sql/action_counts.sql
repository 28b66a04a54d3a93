-- Columns per table, action and personal-data flag.
SELECT table_name, action, likely_pii, count(*) AS n
FROM ($column_actions) WHERE n_rows IS NOT NULL GROUP BY 1, 2, 3
