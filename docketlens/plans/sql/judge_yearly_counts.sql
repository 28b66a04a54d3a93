-- Supervision sentences per year for judges whose names start with 'S'.
SELECT sentencing_judge, CAST(year(sentence_date) AS INTEGER) AS year, count(*) AS n
FROM ($supervision_lengths) WHERE starts_with(sentencing_judge, 'S') GROUP BY 1, 2
