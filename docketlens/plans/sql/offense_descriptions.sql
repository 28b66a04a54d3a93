-- Description variants starting with 'Retail' per statute code.
SELECT title, section, sub_section, description, count(*) AS n
FROM offense_records WHERE starts_with(description, 'Retail')
GROUP BY 1, 2, 3, 4
ORDER BY n DESC, title, section, sub_section NULLS FIRST, description
