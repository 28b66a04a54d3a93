-- Box statistics of assessed amounts per assessment category.
WITH v AS (SELECT assessment_category AS g, assessed_amount AS v FROM financial_records
           WHERE assessed_amount IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY g)
SELECT q.g AS assessment_category, q.n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v ON v.g = q.g GROUP BY q.g, q.n, q.q1, q.median, q.q3
