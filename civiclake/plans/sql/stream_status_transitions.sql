WITH stays AS (
    SELECT * FROM {{request_versions}}
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY chave_unica ORDER BY version)
),
moves AS (
    SELECT
        chave_unica,
        lag(status) OVER history AS from_status,
        status AS to_status,
        (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER history)) / 3600000000 AS hours
    FROM stays
    WINDOW history AS (PARTITION BY chave_unica ORDER BY version)
)
SELECT
    from_status, to_status,
    count(*) AS moves,
    count(DISTINCT chave_unica) AS requests,
    avg(hours) AS mean_hours
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
