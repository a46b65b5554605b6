WITH starts AS (
    SELECT * FROM {{request_versions}}
    WINDOW history AS (PARTITION BY chave_unica ORDER BY version)
    QUALIFY version = 1
        OR status <> lag(status) OVER history
        OR agencia <> lag(agencia) OVER history
)
SELECT
    chave_unica,
    row_number() OVER history AS period_no,
    status, agencia,
    fetched_at AS valid_from,
    lead(fetched_at) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY chave_unica ORDER BY version)
