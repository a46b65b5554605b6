WITH scores AS (
    SELECT
        ano, agencia,
        count(*) AS total_reclamacoes,
        avg((status_analise = 'Resolvido')::INT) AS resolved_share,
        count(*) FILTER (valid) AS valid_closures,
        avg(days) FILTER (valid) AS mean_valid_days,
        avg((days > 30)::INT) FILTER (valid) AS slow_share
    FROM {{timed_requests}}
    WHERE ano IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER (PARTITION BY ano ORDER BY total_reclamacoes DESC) AS volume_rank,
    if(valid_closures = 0, NULL, rank() OVER (PARTITION BY ano ORDER BY mean_valid_days NULLS LAST))
        AS speed_rank
FROM scores
