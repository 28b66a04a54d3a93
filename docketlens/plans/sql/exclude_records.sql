-- Sentence rows without the known bad record (true or unknown key match removed).
SELECT * FROM sentence_records
WHERE NOT (docket_number = 'CP-51-CR-0000000-2015' AND otn = 'U00000000-0'
           AND offense_sequence_number = 1.0)
