-- Supervision rows of the county with most such rows.
WITH sup AS ($supervision_lengths),
top AS (SELECT county FROM sup WHERE county IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT * FROM sup WHERE county = (SELECT county FROM top)
