-- Per table, the docket column with most distinct values, ranked by that count.
WITH d AS (SELECT * FROM ($shared_keys) WHERE column_name = 'docket_number'),
b AS (SELECT table_name, max(n_distinct) AS best FROM d GROUP BY 1),
r AS (SELECT table_name, CAST(dense_rank() OVER (ORDER BY best) AS INTEGER) AS rank FROM b)
SELECT d.table_name, d.column_order, regexp_extract(d.table_name, '^[a-z]+') AS facet,
       replace(regexp_replace(d.table_name, '^[a-z]+_', ''), '_data', '') AS label,
       d.n_with_data, d.n_distinct, r.rank
FROM d JOIN b ON b.table_name = d.table_name AND d.n_distinct = b.best
JOIN r ON r.table_name = d.table_name
