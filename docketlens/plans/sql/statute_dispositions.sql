-- Retail theft sentence rows per sentence disposition.
SELECT offense_disposition, count(*) AS n
FROM ($case_sentences) WHERE offense_title = '18' AND offense_section = '3929'
GROUP BY 1 ORDER BY n DESC, offense_disposition NULLS FIRST
