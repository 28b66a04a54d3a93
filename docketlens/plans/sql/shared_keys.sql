-- Key columns that recur once docket aliases are read as docket_number.
WITH k AS (SELECT * REPLACE (regexp_replace(column_name, '(linked_|originating_|primary_|related_)docket.*', 'docket_number') AS column_name)
           FROM ($column_actions) WHERE contains(action, 'key'))
SELECT * FROM k WHERE column_name IN (SELECT column_name FROM k GROUP BY 1 HAVING count(*) >= 2)
