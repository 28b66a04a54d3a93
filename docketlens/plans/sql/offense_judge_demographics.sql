-- Retail theft sentence rows per disposing judge and defendant race (OTN not compared).
SELECT s.disposing_judge, c.defendant_race, count(*) AS n
FROM sentence_records s
JOIN case_records c ON c.docket_number = s.docket_number
JOIN offense_records o ON o.docket_number = s.docket_number
     AND o.offense_sequence_number = s.offense_sequence_number
WHERE o.title = '18' AND o.section = '3929'
GROUP BY 1, 2
