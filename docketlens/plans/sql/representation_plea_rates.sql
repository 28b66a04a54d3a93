-- Sentenced dockets per attorney representation type and the share with a negotiated plea.
WITH p AS (SELECT docket_number,
                  max(CASE WHEN case_disposition = 'Guilty Plea - Negotiated' THEN 1 ELSE 0 END) AS p
           FROM sentence_records GROUP BY 1),
t AS (SELECT DISTINCT docket_number, representation_type FROM attorney_records)
SELECT t.representation_type, count(*) AS n_dockets, sum(p.p) AS n_negotiated,
       sum(p.p) / count(*) AS share
FROM t JOIN p ON p.docket_number = t.docket_number GROUP BY 1
