-- One row per distinct sentence, conditions text left out.
SELECT DISTINCT docket_number, otn, originating_offense_sequence_number, offense_sequence_number, sentence_type, sentence_date, sentence_period, program_type, effective_sentence_date, min_years, min_months, min_days, min_hours, max_years, max_months, max_days, max_hours, sentencing_judge, sentencing_location, sentencing_event_type, credit_for_time_served, case_disposition, offense_disposition, disposing_judge
FROM sentence_records
