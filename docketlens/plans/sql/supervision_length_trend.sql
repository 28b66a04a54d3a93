-- Retail theft supervision sentences and mean lengths in years per county and year.
SELECT county, CAST(year(sentence_date) AS INTEGER) AS year, count(*) AS n,
       avg(min_dur_years) AS mean_min_years, avg(max_dur_years) AS mean_max_years
FROM ($supervision_lengths) GROUP BY 1, 2
