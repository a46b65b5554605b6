WITH records AS (
    SELECT chave_unica, 0 AS version, NULL::BIGINT AS update_id, * EXCLUDE (chave_unica, copies)
    FROM {{dedupe_requests}}
    UNION ALL
    SELECT chave_unica, version, update_id, unnest(source_row) FROM {{request_versions}}
)
SELECT
    chave_unica,
    if(version = 0, 'kept', if(min(version) OVER same_key = 0, 'updated', 'inserted')) AS action,
    * EXCLUDE (chave_unica, version)
FROM records
WINDOW same_key AS (PARTITION BY chave_unica)
QUALIFY version = max(version) OVER same_key
