-- Per bail amount band: dockets, dockets held for want of bail, sentenced dockets, and per sentence type
-- the dockets with that type, how many were held and their share of the band's sentenced dockets.
WITH b AS (SELECT docket_number, max(bail_set_amount) AS amt FROM bail_actions
           WHERE bail_action = 'Set' GROUP BY 1),
banded AS (
  SELECT docket_number,
         CASE WHEN amt IS NULL THEN 'unknown' WHEN amt < 0 THEN 'below 0'
              WHEN amt < 1000 THEN '0-1000' WHEN amt < 5000 THEN '1000-5000'
              WHEN amt < 10000 THEN '5000-10000' WHEN amt < 25000 THEN '10000-25000'
              WHEN amt < 50000 THEN '25000-50000' WHEN amt < 100000 THEN '50000-100000'
              ELSE '100000+' END AS bail_band,
         CASE WHEN amt IS NULL OR amt < 0 THEN NULL WHEN amt < 1000 THEN 0 WHEN amt < 5000 THEN 1000
              WHEN amt < 10000 THEN 5000 WHEN amt < 25000 THEN 10000 WHEN amt < 50000 THEN 25000
              WHEN amt < 100000 THEN 50000 ELSE 100000 END::DOUBLE AS band_low,
         CASE WHEN amt IS NULL THEN NULL WHEN amt < 0 THEN 0 WHEN amt < 1000 THEN 1000
              WHEN amt < 5000 THEN 5000 WHEN amt < 10000 THEN 10000 WHEN amt < 25000 THEN 25000
              WHEN amt < 50000 THEN 50000 WHEN amt < 100000 THEN 100000 ELSE NULL END::DOUBLE AS band_high
  FROM b),
held AS (SELECT DISTINCT c.docket_number FROM case_records c
         JOIN lower_court_confinements l ON l.docket_number = c.originating_docket_number
         WHERE lower(trim(l.confinement_reason)) = 'unable to post bail'),
d AS (SELECT banded.*, CASE WHEN held.docket_number IS NULL THEN 0 ELSE 1 END AS h,
             EXISTS (SELECT 1 FROM sentence_records s WHERE s.docket_number = banded.docket_number) AS sent
      FROM banded LEFT JOIN held USING (docket_number)),
bands AS (SELECT bail_band, band_low, band_high, count(*) AS n_dockets, sum(h) AS n_unable_to_post,
                 sum(h) / count(*) AS share_unable_to_post, count(*) FILTER (WHERE sent) AS n_sentenced
          FROM d GROUP BY 1, 2, 3),
t AS (SELECT DISTINCT docket_number, sentence_type FROM sentence_records),
by_type AS (SELECT d.bail_band, t.sentence_type, count(*) AS n_type_dockets, sum(d.h) AS n_type_unable_to_post
            FROM d JOIN t USING (docket_number) GROUP BY 1, 2)
SELECT bands.bail_band, band_low, band_high, n_dockets, n_unable_to_post, share_unable_to_post, n_sentenced,
       sentence_type, n_type_dockets, n_type_unable_to_post, n_type_dockets / n_sentenced AS share_of_sentenced
FROM bands LEFT JOIN by_type USING (bail_band)
