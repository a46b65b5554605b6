WITH trimmed AS (
    SELECT * REPLACE (regexp_replace(agencia, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS agencia)
    FROM {{request_versions}}
),
stays AS (
    SELECT * FROM trimmed
    WHERE agencia NOT IN ('', 'NÃO INFORMADO', 'N/A', 'UNSPECIFIED', 'UNKNOWN')
    QUALIFY agencia IS DISTINCT FROM lag(agencia) OVER (PARTITION BY chave_unica ORDER BY version)
)
SELECT
    earlier.agencia AS from_agency,
    later.agencia AS to_agency,
    count(*) AS handoffs,
    count(DISTINCT later.chave_unica) AS requests,
    avg((epoch_us(later.fetched_at) - epoch_us(earlier.fetched_at)) / 3600000000) AS mean_hours_held
FROM stays AS later
ASOF JOIN stays AS earlier
    ON earlier.chave_unica = later.chave_unica AND earlier.version < later.version
GROUP BY ALL
