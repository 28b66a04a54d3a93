-- Per disposing judge: sentenced dockets and the share with a negotiated guilty plea.
WITH d AS (SELECT disposing_judge, docket_number,
                  max(CASE WHEN case_disposition = 'Guilty Plea - Negotiated' THEN 1 ELSE 0 END) AS p
           FROM sentence_records GROUP BY 1, 2)
SELECT disposing_judge, count(*) AS n_dockets, sum(p) AS n_negotiated,
       sum(p) / count(*) AS share
FROM d GROUP BY 1
