-- Sentence-case pairs sharing a docket, per sentence type and gender.
SELECT s.sentence_type, c.defendant_gender, count(*) AS n
FROM sentence_records s JOIN case_records c ON c.docket_number = s.docket_number
GROUP BY 1, 2
