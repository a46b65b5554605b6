-- The deliveries that have a key, numbered from each key's first.
SELECT *, row_number() OVER (PARTITION BY chave_unica ORDER BY fetched_at, update_id) AS version
FROM {{staged_deliveries}}
WHERE chave_unica IS NOT NULL
