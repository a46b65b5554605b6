SELECT
    agencia, bairro,
    CASE
        WHEN data_criacao <= as_of - INTERVAL 366 DAY THEN 'over 365'
        WHEN data_criacao <= as_of - INTERVAL 31 DAY THEN '31-365'
        WHEN data_criacao <= as_of - INTERVAL 8 DAY THEN '8-30'
        WHEN data_criacao <= as_of THEN '0-7'
        ELSE 'unknown'
    END AS age_band,
    count(*) AS requests,
    min(data_criacao) AS oldest_created
FROM {{timed_requests}}
WHERE status_analise = 'Em andamento'
GROUP BY ALL
