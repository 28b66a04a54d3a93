-- Sentence rows per sentencing judge and sentence type.
SELECT sentencing_judge, sentence_type, count(*) AS n FROM sentence_records GROUP BY 1, 2
