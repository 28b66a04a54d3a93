-- Per bail authority: dockets it set bail on, box statistics of the largest amount it set per docket,
-- and the dockets whose defendant could not post bail.
WITH d AS (SELECT bail_action_authority AS a, docket_number, max(bail_set_amount) AS v FROM bail_actions
           WHERE bail_action = 'Set' GROUP BY 1, 2),
held AS (SELECT DISTINCT c.docket_number FROM case_records c
         JOIN lower_court_confinements l ON l.docket_number = c.originating_docket_number
         WHERE lower(trim(l.confinement_reason)) = 'unable to post bail'),
counts AS (SELECT a, count(*) AS n_dockets, count(held.docket_number) AS n_unable_to_post
           FROM d LEFT JOIN held USING (docket_number) GROUP BY 1),
v AS (SELECT a, v FROM d WHERE v IS NOT NULL),
q AS (SELECT a, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY 1),
box AS (SELECT q.a, q.n, q.q1, q.median, q.q3,
               min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
               max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
               count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1))
                 AS n_outliers
        FROM q JOIN v ON v.a IS NOT DISTINCT FROM q.a GROUP BY q.a, q.n, q.q1, q.median, q.q3)
SELECT counts.a AS bail_action_authority, n_dockets, coalesce(box.n, 0) AS n_amounts, q1, median, q3,
       whisker_low, whisker_high, coalesce(n_outliers, 0) AS n_outliers, n_unable_to_post,
       n_unable_to_post / n_dockets AS share_unable_to_post
FROM counts LEFT JOIN box ON box.a IS NOT DISTINCT FROM counts.a
