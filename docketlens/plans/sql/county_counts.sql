-- Widened sentence rows per county.
SELECT county, count(*) AS n FROM ($case_sentences) GROUP BY 1
