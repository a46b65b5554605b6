SELECT
    agencia, nome_agencia,
    count(*) AS total_reclamacoes,
    ((200 * sum(days) + count(days)) // (2 * nullif(count(days), 0)))::DOUBLE / 100
        AS tempo_medio_resolucao_dias
FROM {{key_pairs}}
GROUP BY ALL
