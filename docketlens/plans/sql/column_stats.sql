-- Fill count, exact distinct count and fill rate of every catalog column.
WITH v AS (
  SELECT 'case_records' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM case_records) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'sentence_records' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM sentence_records) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'offense_records' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM offense_records) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'financial_records' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM financial_records) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'bail_actions' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM bail_actions) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'attorney_records' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM attorney_records) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'lower_court_confinements' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM lower_court_confinements) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'diversion_records' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM diversion_records) ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'payment_plans' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM payment_plans) ON COLUMNS(*) INTO NAME column_name VALUE value)
),
agg AS (SELECT table_name, column_name, count(*) AS n_with_data, count(DISTINCT CASE value WHEN '-0.0' THEN '0.0' ELSE value END) AS n_distinct
        FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT 'case_records' AS table_name, count(*) AS n FROM case_records
  UNION ALL
  SELECT 'sentence_records' AS table_name, count(*) AS n FROM sentence_records
  UNION ALL
  SELECT 'offense_records' AS table_name, count(*) AS n FROM offense_records
  UNION ALL
  SELECT 'financial_records' AS table_name, count(*) AS n FROM financial_records
  UNION ALL
  SELECT 'bail_actions' AS table_name, count(*) AS n FROM bail_actions
  UNION ALL
  SELECT 'attorney_records' AS table_name, count(*) AS n FROM attorney_records
  UNION ALL
  SELECT 'lower_court_confinements' AS table_name, count(*) AS n FROM lower_court_confinements
  UNION ALL
  SELECT 'diversion_records' AS table_name, count(*) AS n FROM diversion_records
  UNION ALL
  SELECT 'payment_plans' AS table_name, count(*) AS n FROM payment_plans
),
c AS ($catalog_columns)
SELECT c.table_name, c.column_name, c.ordinal_position AS column_order, c.data_type,
       coalesce(agg.n_with_data, 0) AS n_with_data, coalesce(agg.n_distinct, 0) AS n_distinct,
       coalesce(agg.n_with_data, 0) / nullif(r.n, 0) AS pct_with_data
FROM c LEFT JOIN agg ON agg.table_name = c.table_name AND agg.column_name = c.column_name
LEFT JOIN r ON r.table_name = c.table_name
