-- Count and mean supervision lengths per judge and county.
SELECT sentencing_judge, county, count(*) AS n,
       avg(min_dur_years) AS min_dur_years, avg(max_dur_years) AS max_dur_years
FROM ($supervision_lengths) GROUP BY 1, 2
ORDER BY n DESC, sentencing_judge NULLS FIRST, county NULLS FIRST
