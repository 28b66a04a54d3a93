-- Distinct dockets and counties, first and last filing per pseudonymous defendant.
SELECT sha256(defendant_name || '---' || strftime(defendant_dob, '%Y-%m-%d')) AS defendant_id,
       count(DISTINCT docket_number) AS n_dockets, count(DISTINCT county) AS n_counties,
       min(filed_date) AS first_filed, max(filed_date) AS last_filed
FROM case_records WHERE defendant_name IS NOT NULL AND defendant_dob IS NOT NULL GROUP BY 1
