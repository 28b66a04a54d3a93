-- Money owed and balance per county and filing year of the docket.
WITH m AS (
  SELECT docket_number,
         sum(CAST(assessed_amount AS DECIMAL(24,2)) + CAST(adjusted_amount AS DECIMAL(24,2))) AS owed,
         sum(CAST(balance AS DECIMAL(24,2))) AS bal
  FROM financial_records WHERE assessment_category IN ('Restitution', 'Fines') GROUP BY 1),
p AS (SELECT DISTINCT docket_number, county, CAST(year(filed_date) AS INTEGER) AS filed_year FROM case_records)
SELECT p.county, p.filed_year, count(*) AS n_dockets,
       CAST(sum(m.owed) AS DOUBLE) AS total_money_owed, CAST(sum(m.bal) AS DOUBLE) AS current_balance
FROM m JOIN p ON p.docket_number = m.docket_number GROUP BY 1, 2
