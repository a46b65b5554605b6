SELECT
    tipo_reclamacao,
    count(*) AS total_reclamacoes,
    avg(days) AS mean_days,
    count(*) FILTER (valid) AS valid_closures,
    avg(days) FILTER (valid) AS mean_valid_days
FROM {{timed_requests}}
GROUP BY ALL
