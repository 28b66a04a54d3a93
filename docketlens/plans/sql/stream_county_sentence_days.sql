-- Sentence rows per county of the docket's case rows and sentence day.
SELECT c.county, CAST(s.sentence_date AS DATE) AS sentence_day, count(*) AS n
FROM sentence_records s
LEFT JOIN (SELECT DISTINCT docket_number, county FROM case_records) c ON c.docket_number = s.docket_number
GROUP BY 1, 2
