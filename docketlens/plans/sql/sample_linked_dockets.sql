-- First ten sentenced dockets whose OTN also has financial and payment plan rows.
SELECT CAST(row_number() OVER (ORDER BY docket_number) AS INTEGER) AS rank, docket_number
FROM (SELECT DISTINCT s.docket_number FROM sentence_records s
      WHERE s.otn IN (SELECT otn FROM financial_records) AND s.otn IN (SELECT otn FROM payment_plans))
ORDER BY docket_number LIMIT 10
