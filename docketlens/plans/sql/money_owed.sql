-- Restitution and fines owed (assessed + adjusted) and balance per docket, exact to the cent.
SELECT docket_number,
       CAST(sum(CAST(assessed_amount AS DECIMAL(24,2)) + CAST(adjusted_amount AS DECIMAL(24,2))) AS DOUBLE) AS total_money_owed,
       CAST(sum(CAST(balance AS DECIMAL(24,2))) AS DOUBLE) AS current_balance
FROM financial_records WHERE assessment_category IN ('Restitution', 'Fines')
GROUP BY 1
