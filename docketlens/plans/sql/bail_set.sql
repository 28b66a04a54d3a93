-- Largest bail amount among each docket's 'Set' actions.
SELECT docket_number, max(bail_set_amount) AS bail_amount
FROM bail_actions WHERE bail_action = 'Set' GROUP BY 1
