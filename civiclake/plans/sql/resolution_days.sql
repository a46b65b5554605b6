SELECT
    days AS dias_para_resolver,
    count(*) AS total_reclamacoes,
    count(*) FILTER (valid) AS valid_closures
FROM {{timed_requests}}
GROUP BY ALL
