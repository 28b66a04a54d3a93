-- Days from a docket's earliest filing to its first sentence: box statistics, mean and sentences
-- dated before filing, per county and filing year.
WITH f AS (SELECT docket_number, min(filed_date) AS filed, min(county) AS county FROM case_records GROUP BY 1),
s AS (SELECT docket_number, min(sentence_date) AS first_sentence FROM sentence_records GROUP BY 1),
v AS (SELECT f.county, year(f.filed) AS filed_year,
             date_diff('day', f.filed, CAST(s.first_sentence AS DATE))::DOUBLE AS v
      FROM f JOIN s USING (docket_number) WHERE f.filed IS NOT NULL AND s.first_sentence IS NOT NULL),
q AS (SELECT county, filed_year, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3, avg(v) AS mean_days,
             count(*) FILTER (WHERE v < 0) AS n_before_filing
      FROM v GROUP BY 1, 2)
SELECT q.county, q.filed_year, q.n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers,
       q.mean_days, q.n_before_filing
FROM q JOIN v ON v.county IS NOT DISTINCT FROM q.county AND v.filed_year IS NOT DISTINCT FROM q.filed_year
GROUP BY q.county, q.filed_year, q.n, q.q1, q.median, q.q3, q.mean_days, q.n_before_filing
