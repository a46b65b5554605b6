WITH versions AS (
    SELECT
        chave_unica, version, agencia,
        data_criacao + INTERVAL 744 HOUR AS deadline,
        min(fetched_at) FILTER (status_analise IN ('Resolvido', 'Cancelado'))
            OVER (PARTITION BY chave_unica) AS settled_at
    FROM {{request_versions}}
)
SELECT * EXCLUDE (version)
FROM versions
WHERE version = 1
    AND deadline <= (SELECT max(fetched_at) FROM request_updates)
    AND (settled_at IS NULL OR settled_at >= deadline)
