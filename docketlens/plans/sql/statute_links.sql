-- Title numbers and title page addresses from index page lines.
WITH lines AS (SELECT unnest(string_split(html, chr(10))) AS line FROM statute_pages),
u AS (SELECT nullif(regexp_extract(line, 'https[^"]*'), '') AS url FROM lines WHERE contains(line, 'txtType=HTM')),
t AS (SELECT url, TRY_CAST(nullif(regexp_extract(url, '(\d+)$$', 1), '') AS INTEGER) AS title,
             regexp_extract(url, '^https://[^/]*') AS site FROM u)
SELECT site, title, url,
       site || '/statutes/iframe?ttl=' || CASE WHEN length(CAST(title AS VARCHAR)) < 2
                                               THEN lpad(CAST(title AS VARCHAR), 2, '0')
                                               ELSE CAST(title AS VARCHAR) END AS iframe_url
FROM t WHERE title > 0
