-- Staging rows with the landed record that each was made from, as the struct source_row.
WITH tagged AS (SELECT request AS source_row, * FROM service_requests AS request)
SELECT * FROM (WITH service_requests AS (FROM tagged) FROM {{staging_table}})
