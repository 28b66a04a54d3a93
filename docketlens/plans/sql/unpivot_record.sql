-- One docket's case rows as field and value pairs.
SELECT docket_number, 'docket_number' AS field, docket_number AS value FROM case_records WHERE docket_number = 'CP-51-CR-0000000-2015'
UNION ALL
SELECT docket_number, 'otn' AS field, otn AS value FROM case_records WHERE docket_number = 'CP-51-CR-0000000-2015'
UNION ALL
SELECT docket_number, 'originating_docket_number' AS field, originating_docket_number AS value FROM case_records WHERE docket_number = 'CP-51-CR-0000000-2015'
UNION ALL
SELECT docket_number, 'county' AS field, county AS value FROM case_records WHERE docket_number = 'CP-51-CR-0000000-2015'
UNION ALL
SELECT docket_number, 'filed_date' AS field, strftime(filed_date, '%Y-%m-%d') AS value FROM case_records WHERE docket_number = 'CP-51-CR-0000000-2015'
UNION ALL
SELECT docket_number, 'initiation_date' AS field, strftime(initiation_date, '%Y-%m-%d') AS value FROM case_records WHERE docket_number = 'CP-51-CR-0000000-2015'
UNION ALL
SELECT docket_number, 'arrest_date' AS field, strftime(arrest_date, '%Y-%m-%d') AS value FROM case_records WHERE docket_number = 'CP-51-CR-0000000-2015'
UNION ALL
SELECT docket_number, 'case_status' AS field, case_status AS value FROM case_records WHERE docket_number = 'CP-51-CR-0000000-2015'
UNION ALL
SELECT docket_number, 'defendant_name' AS field, defendant_name AS value FROM case_records WHERE docket_number = 'CP-51-CR-0000000-2015'
UNION ALL
SELECT docket_number, 'defendant_gender' AS field, defendant_gender AS value FROM case_records WHERE docket_number = 'CP-51-CR-0000000-2015'
UNION ALL
SELECT docket_number, 'defendant_race' AS field, defendant_race AS value FROM case_records WHERE docket_number = 'CP-51-CR-0000000-2015'
UNION ALL
SELECT docket_number, 'defendant_dob' AS field, strftime(defendant_dob, '%Y-%m-%d') AS value FROM case_records WHERE docket_number = 'CP-51-CR-0000000-2015'
UNION ALL
SELECT docket_number, 'defendant_zip_code' AS field, defendant_zip_code AS value FROM case_records WHERE docket_number = 'CP-51-CR-0000000-2015'
