SELECT
    window_start,
    window_start + INTERVAL 7 DAY AS window_end,
    bairro,
    count(*) AS requests,
    count(*) FILTER (status_analise = 'Em andamento') AS in_progress
FROM (
    SELECT *, (data_criacao::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start
    FROM {{staging_table}}
    WHERE data_criacao IS NOT NULL
)
GROUP BY ALL
