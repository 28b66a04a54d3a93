-- Every column of the nine catalog tables with position and type name.
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal_position,
       CASE WHEN data_type LIKE 'TIMESTAMP%' THEN 'TIMESTAMP' ELSE data_type END AS data_type
FROM information_schema.columns WHERE table_name IN ('case_records', 'sentence_records', 'offense_records', 'financial_records', 'bail_actions', 'attorney_records', 'lower_court_confinements', 'diversion_records', 'payment_plans')
