-- Retail theft probation and parole sentences with lengths in hours and years.
SELECT docket_number, otn, offense_sequence_number, sentence_type, sentence_date,
       sentencing_judge, disposing_judge, county, defendant_gender, defendant_race,
       offense_title, offense_section, offense_sub_section,
       min_years * 8760 + min_months * 720 + min_days * 24 + min_hours AS min_dur_hours,
       max_years * 8760 + max_months * 720 + max_days * 24 + max_hours AS max_dur_hours,
       (min_years * 8760 + min_months * 720 + min_days * 24 + min_hours) / 8760 AS min_dur_years,
       (max_years * 8760 + max_months * 720 + max_days * 24 + max_hours) / 8760 AS max_dur_years
FROM ($case_sentences)
WHERE offense_title = '18' AND offense_section = '3929' AND sentence_type IN ('Probation', 'Parole')
