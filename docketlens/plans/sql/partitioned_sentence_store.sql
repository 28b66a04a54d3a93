-- Every sentence row with its sentence year.
SELECT *, CAST(year(sentence_date) AS INTEGER) AS sentence_year FROM sentence_records
