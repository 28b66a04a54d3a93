-- Sentence lengths in whole months (halves to even), age at sentencing and statute code.
SELECT s.docket_number, s.offense_sequence_number, s.disposing_judge, s.sentence_type,
       o.title || '_' || o.section || coalesce('_' || o.sub_section, '') AS title_section,
       datediff('day', c.defendant_dob, CAST(s.sentence_date AS DATE)) / CAST(365.25 AS DOUBLE) AS age_at_sentence,
       CAST(round_even(s.min_years * 12, 0) + s.min_months + round_even(s.min_days / 30, 0) AS INTEGER) AS min_months,
       CAST(round_even(s.max_years * 12, 0) + s.max_months + round_even(s.max_days / 30, 0) AS INTEGER) AS max_months
FROM sentence_records s
JOIN case_records c ON c.docket_number = s.docket_number
JOIN offense_records o ON o.docket_number = s.docket_number
     AND o.offense_sequence_number = s.offense_sequence_number
WHERE o.title NOT IN ('129-64', 'CO', 'CP', 'FC', 'LO', 'Migrated', 'Migration')
