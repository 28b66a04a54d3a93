-- Distinct defendant race values of cases, null included.
SELECT DISTINCT defendant_race FROM case_records
