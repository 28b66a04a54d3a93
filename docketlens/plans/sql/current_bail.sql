-- Each docket's bail actions on its latest action date, ties kept.
SELECT b.* FROM bail_actions b
JOIN (SELECT docket_number, max(bail_action_date) AS d FROM bail_actions GROUP BY 1) l
  ON l.docket_number = b.docket_number AND l.d = b.bail_action_date
