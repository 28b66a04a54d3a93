-- Raw sentence rows per sentencing judge.
SELECT sentencing_judge, count(*) AS n FROM sentence_records GROUP BY 1
