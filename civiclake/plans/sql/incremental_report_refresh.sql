WITH batches (batch, cut) AS (
    VALUES
        (0, NULL),
        (1, TIMESTAMP '2023-01-01'),
        (2, TIMESTAMP '2024-01-01'),
        (3, TIMESTAMP 'infinity')
)
SELECT
    batch::BIGINT AS batch,
    agencia,
    count(*) AS total_reclamacoes,
    count(*) FILTER (status_analise = 'Resolvido') AS resolved,
    count(*) FILTER (trusted_class = 'Lenta') AS casos_lentos,
    coalesce(sum(days), 0)::BIGINT AS total_days
FROM {{record_validity}}
JOIN batches ON if(batch = 0, version = 0, fetched_at < cut AND replaced_at >= cut)
GROUP BY ALL
