SELECT
    window_start,
    window_start + INTERVAL 1 MONTH AS window_end,
    CASE
        WHEN window_start IN ('2024-04-01', '2024-06-01') THEN 'replaced'
        WHEN window_start < '2024-06-15' THEN 'kept'
        ELSE 'loaded'
    END AS action,
    count(*) FILTER (data_criacao < '2024-06-15') AS records_before,
    count(*) AS records
FROM (SELECT *, date_trunc('month', data_criacao)::TIMESTAMP AS window_start FROM {{raw_table}})
WHERE data_criacao >= '2010-01-01' AND data_criacao < '2025-01-01'
GROUP BY window_start
