-- Case rows with name and birth date replaced by a SHA-256 identifier; birth month kept.
SELECT docket_number, otn, originating_docket_number, county, filed_date, initiation_date,
       arrest_date, case_status, defendant_gender, defendant_race,
       CAST(date_trunc('month', defendant_dob) AS DATE) AS defendant_dob, defendant_zip_code,
       sha256(defendant_name || '---' || strftime(defendant_dob, '%Y-%m-%d')) AS defendant_id
FROM case_records
