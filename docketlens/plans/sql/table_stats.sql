-- Rows, distinct dockets and distinct OTNs of tables with both keys.
SELECT 'case_records' AS table_name, count(*) AS n_rows, count(DISTINCT docket_number) AS n_docket, count(DISTINCT otn) AS n_otn FROM case_records
UNION ALL
SELECT 'sentence_records' AS table_name, count(*) AS n_rows, count(DISTINCT docket_number) AS n_docket, count(DISTINCT otn) AS n_otn FROM sentence_records
UNION ALL
SELECT 'offense_records' AS table_name, count(*) AS n_rows, count(DISTINCT docket_number) AS n_docket, count(DISTINCT otn) AS n_otn FROM offense_records
UNION ALL
SELECT 'financial_records' AS table_name, count(*) AS n_rows, count(DISTINCT docket_number) AS n_docket, count(DISTINCT otn) AS n_otn FROM financial_records
UNION ALL
SELECT 'bail_actions' AS table_name, count(*) AS n_rows, count(DISTINCT docket_number) AS n_docket, count(DISTINCT otn) AS n_otn FROM bail_actions
UNION ALL
SELECT 'attorney_records' AS table_name, count(*) AS n_rows, count(DISTINCT docket_number) AS n_docket, count(DISTINCT otn) AS n_otn FROM attorney_records
UNION ALL
SELECT 'diversion_records' AS table_name, count(*) AS n_rows, count(DISTINCT docket_number) AS n_docket, count(DISTINCT otn) AS n_otn FROM diversion_records
UNION ALL
SELECT 'payment_plans' AS table_name, count(*) AS n_rows, count(DISTINCT docket_number) AS n_docket, count(DISTINCT otn) AS n_otn FROM payment_plans
