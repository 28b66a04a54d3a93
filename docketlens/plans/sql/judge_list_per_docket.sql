-- Each docket's distinct sentencing judges, sorted and joined with '; '.
SELECT docket_number,
       string_agg(DISTINCT sentencing_judge, '; ' ORDER BY sentencing_judge) AS judges,
       CAST(count(DISTINCT sentencing_judge) AS INTEGER) AS n_judges
FROM sentence_records GROUP BY 1
