SELECT
    chave_unica, agencia, nome_agencia,
    count(*) AS pairs,
    count(days) AS timed_pairs,
    count(*) FILTER (trusted_class = 'Lenta') AS slow_pairs,
    sum(days)::DOUBLE AS total_days
FROM {{key_pairs}}
GROUP BY ALL
