WITH filed AS (SELECT docket_number, min(filed_date) AS first_filed FROM case_records GROUP BY 1),
lengths AS (
  SELECT *, round_even(min_years * 12, 0) + min_months + round_even(min_days / 30, 0) AS shortest,
         round_even(max_years * 12, 0) + max_months + round_even(max_days / 30, 0) AS longest
  FROM sentence_records),
sentences AS (
  SELECT docket_number NOT IN (SELECT docket_number FROM case_records) AS no_case,
         NOT EXISTS (FROM offense_records o WHERE o.docket_number = s.docket_number
                     AND o.offense_sequence_number = s.offense_sequence_number) AS no_offense,
         CAST(sentence_date AS DATE) < first_filed AS before_filing, shortest > longest AS min_above_max
  FROM lengths s LEFT JOIN filed USING (docket_number)),
confinements AS (
  SELECT NOT EXISTS (FROM case_records c WHERE c.originating_docket_number = l.docket_number) AS no_upper_case,
         confinement_end_date < confinement_date AS end_before_start
  FROM lower_court_confinements l),
payments AS (
  SELECT round(100 * assessed_amount) + round(100 * adjusted_amount) - round(100 * payment_amount)
         - round(100 * non_monetary_payment_amount) <> round(100 * balance) AS wrong_balance
  FROM financial_records)
SELECT 'no_case' AS check_name, 'sentence_records' AS table_name, count(*) AS n_rows,
       count(*) FILTER (no_case) AS n_failed FROM sentences
UNION ALL SELECT 'no_offense', 'sentence_records', count(*), count(*) FILTER (no_offense) FROM sentences
UNION ALL SELECT 'before_filing', 'sentence_records', count(*), count(*) FILTER (before_filing) FROM sentences
UNION ALL SELECT 'min_above_max', 'sentence_records', count(*), count(*) FILTER (min_above_max) FROM sentences
UNION ALL SELECT 'arrest_after_filing', 'case_records', count(*), count(*) FILTER (arrest_date > filed_date)
FROM case_records
UNION ALL SELECT 'placeholder_birth', 'case_records', count(*), count(*) FILTER (defendant_dob = DATE '1900-01-01')
FROM case_records
UNION ALL SELECT 'no_upper_case', 'lower_court_confinements', count(*), count(*) FILTER (no_upper_case)
FROM confinements
UNION ALL SELECT 'end_before_start', 'lower_court_confinements', count(*), count(*) FILTER (end_before_start)
FROM confinements
UNION ALL SELECT 'wrong_balance', 'financial_records', count(*), count(*) FILTER (wrong_balance) FROM payments
