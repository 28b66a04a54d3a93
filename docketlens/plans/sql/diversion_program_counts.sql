-- Admissions, distinct dockets and mean period in months per program type and year.
SELECT diversionary_program_type, CAST(year(program_admission_date) AS INTEGER) AS admission_year,
       count(*) AS n, count(DISTINCT docket_number) AS n_dockets,
       avg(program_period_years * 12 + program_period_months + program_period_days / 30) AS avg_period_months
FROM diversion_records GROUP BY 1, 2
