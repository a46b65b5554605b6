-- The landing columns with their positions.
SELECT unnest(names) AS column_name, generate_subscripts(names, 1)::BIGINT AS position
FROM (SELECT list(column_name) AS names FROM (DESCRIBE service_requests))
