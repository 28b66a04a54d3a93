-- Suggested handling and personal-data flag per column, first rule wins.
WITH s AS ($column_stats), t AS ($table_stats),
j AS (SELECT s.*, t.n_rows,
             round(n_with_data / nullif(n_distinct, 0), 2) AS est_rows_same_value
      FROM s LEFT JOIN t ON t.table_name = s.table_name)
SELECT table_name, column_name, column_order, data_type, n_with_data, n_distinct, pct_with_data,
       n_rows, est_rows_same_value,
       contains(column_name, 'dob') OR contains(column_name, 'defendant_name') AS likely_pii,
       CASE WHEN n_distinct = 1 THEN 'drop: only one value'
            WHEN pct_with_data < 0.5 THEN 'drop: many nulls'
            WHEN contains(column_name, 'date') OR contains(column_name, 'dt') OR data_type = 'DATE' THEN 'date'
            WHEN contains(column_name, 'percentage') OR data_type = 'DOUBLE' THEN 'numeric'
            WHEN contains(column_name, 'otn') OR contains(replace(column_name, 'docket_entry', ''), 'docket') THEN 'key'
            WHEN est_rows_same_value <= 2 THEN 'likely key'
            WHEN contains(column_name, 'identifier') THEN 'likely key'
            WHEN n_distinct = 2 THEN 'group: dichotomous'
            WHEN n_distinct <= 10 THEN 'group: <= 10'
            WHEN n_distinct <= 30 THEN 'group: <= 30'
            ELSE 'other' END AS action
FROM j
