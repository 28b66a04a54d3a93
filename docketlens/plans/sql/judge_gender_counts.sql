-- Sentence-case pairs per sentencing judge, sentence type and defendant gender.
SELECT s.sentencing_judge, s.sentence_type, c.defendant_gender, count(*) AS n
FROM sentence_records s JOIN case_records c ON c.docket_number = s.docket_number
GROUP BY 1, 2, 3
