-- Type chosen for every extract column from its snake_case name, first rule wins.
WITH n AS ($normalize_names)
SELECT table_name, ordinal, column_name,
       CASE WHEN column_name = 'sentence_date' THEN 'TIMESTAMP'
            WHEN suffix(column_name, 'date') OR suffix(column_name, 'dt') OR suffix(column_name, 'dob') THEN 'DATE'
            WHEN regexp_matches(column_name, 'amt|amount|balance|credit|days|hours|months|years|indicator')
              OR prefix(column_name, 'max') OR prefix(column_name, 'min')
              OR contains(replace(replace(replace(column_name, 'court_number', ''), 'docket_number', ''),
                                  'link_number', ''), 'number') THEN 'DOUBLE'
            ELSE 'VARCHAR' END AS data_type
FROM n
