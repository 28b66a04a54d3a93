-- The six most frequent offense descriptions, ties by value with null last.
SELECT CAST(row_number() OVER (ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank, value, n
FROM (SELECT description AS value, count(*) AS n FROM offense_records GROUP BY 1)
ORDER BY n DESC, value ASC NULLS LAST LIMIT 6
