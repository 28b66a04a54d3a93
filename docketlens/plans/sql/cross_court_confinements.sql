-- Case rows with the confinements of their originating lower-court docket.
SELECT c.docket_number, c.originating_docket_number, lc.confinement_type, lc.confinement_reason,
       lc.confinement_date, lc.confinement_end_date
FROM case_records c LEFT JOIN lower_court_confinements lc
  ON lc.docket_number = c.originating_docket_number
