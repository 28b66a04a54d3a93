-- Snake_case table and column names from extract file names and header lines.
WITH h AS (SELECT regexp_replace(file_name, '(_\d+)?\.txt$$', '') AS kind, min_by(line, file_name) AS line
           FROM extract_lines WHERE line_no = 1 GROUP BY 1),
f AS (SELECT kind, unnest(string_split(line, '|')) AS raw_name,
             generate_subscripts(string_split(line, '|'), 1) AS ordinal FROM h),
s AS (SELECT kind, ordinal, raw_name,
             regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(raw_name,
               '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')),
               '[^a-z0-9]+', '_', 'g'), '^_+|_+$$', '', 'g') AS base,
             regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(kind,
               '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')),
               '[^a-z0-9]+', '_', 'g'), '^_+|_+$$', '', 'g') AS table_name
      FROM f)
SELECT table_name, CAST(ordinal AS INTEGER) AS ordinal, raw_name,
       CASE WHEN row_number() OVER (PARTITION BY table_name, base ORDER BY ordinal) = 1 THEN base
            ELSE base || '_' || CAST(row_number() OVER (PARTITION BY table_name, base ORDER BY ordinal) AS VARCHAR)
       END AS column_name
FROM s
