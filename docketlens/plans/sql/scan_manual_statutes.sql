-- Hand-kept statutes trimmed, with blank and NA values as null.
SELECT CASE WHEN trim(title_number, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) IN ('', 'NA') THEN NULL ELSE trim(title_number, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END AS title_number,
       CASE WHEN trim(title_text, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) IN ('', 'NA') THEN NULL ELSE trim(title_text, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END AS title_text,
       CASE WHEN trim(chapter_number, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) IN ('', 'NA') THEN NULL ELSE trim(chapter_number, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END AS chapter_number,
       CASE WHEN trim(chapter_text, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) IN ('', 'NA') THEN NULL ELSE trim(chapter_text, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END AS chapter_text,
       CASE WHEN trim(offense_section, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) IN ('', 'NA') THEN NULL ELSE trim(offense_section, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END AS offense_section,
       CASE WHEN trim(offense_text, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) IN ('', 'NA') THEN NULL ELSE trim(offense_text, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END AS offense_text,
       CASE WHEN trim(section_number, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) IN ('', 'NA') THEN NULL ELSE trim(section_number, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END AS section_number,
       CASE WHEN trim(section_text, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) IN ('', 'NA') THEN NULL ELSE trim(section_text, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END AS section_text,
       CASE WHEN trim(subsection_number, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) IN ('', 'NA') THEN NULL ELSE trim(subsection_number, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END AS subsection_number,
       CASE WHEN trim(subsection_text, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) IN ('', 'NA') THEN NULL ELSE trim(subsection_text, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END AS subsection_text,
       CASE WHEN trim(article_number, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) IN ('', 'NA') THEN NULL ELSE trim(article_number, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END AS article_number,
       CASE WHEN trim(article_text, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) IN ('', 'NA') THEN NULL ELSE trim(article_text, ' '||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)) END AS article_text
FROM statute_manual
