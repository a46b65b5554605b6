-- Every record of a key, landed or refetched, and the span of fetch times in which it was current.
WITH starting AS (SELECT * EXCLUDE (chave_unica, copies) FROM {{dedupe_requests}}),
records AS (
    SELECT *, 0 AS version, TIMESTAMP '-infinity' AS fetched_at
    FROM (WITH service_requests AS (FROM starting) FROM {{timed_requests}})
    UNION ALL BY NAME
    SELECT * FROM {{request_versions}}
)
SELECT
    *,
    lead(fetched_at, 1, TIMESTAMP 'infinity') OVER (PARTITION BY chave_unica ORDER BY version)
        AS replaced_at
FROM records
