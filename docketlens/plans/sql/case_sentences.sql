-- Sentences widened with case demographics and the sentenced offense's code.
SELECT s.docket_number, s.otn, s.offense_sequence_number, s.sentence_type, s.sentence_date,
       s.min_years, s.min_months, s.min_days, s.min_hours,
       s.max_years, s.max_months, s.max_days, s.max_hours,
       s.sentencing_judge, s.case_disposition, s.offense_disposition, s.disposing_judge,
       c.county, c.defendant_gender, c.defendant_race, c.defendant_zip_code,
       o.title AS offense_title, o.section AS offense_section, o.sub_section AS offense_sub_section
FROM sentence_records s
JOIN case_records c ON c.docket_number = s.docket_number
JOIN offense_records o ON o.docket_number = s.docket_number AND o.otn = s.otn
     AND o.offense_sequence_number = s.offense_sequence_number
