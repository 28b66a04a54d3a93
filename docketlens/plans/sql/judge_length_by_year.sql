-- Box statistics per year of the maximum supervision length of the judge with most rows.
WITH sup AS ($supervision_lengths),
j AS (SELECT sentencing_judge FROM sup WHERE sentencing_judge IS NOT NULL
      GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
v AS (SELECT CAST(year(sentence_date) AS INTEGER) AS g, max_dur_years AS v FROM sup
      WHERE sentencing_judge = (SELECT sentencing_judge FROM j) AND max_dur_years IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY g)
SELECT q.g AS year, q.n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v ON v.g = q.g GROUP BY q.g, q.n, q.q1, q.median, q.q3
