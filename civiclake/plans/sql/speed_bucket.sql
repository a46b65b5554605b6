SELECT ano, categoria_tempo_resolucao, count(*) AS total_reclamacoes
FROM {{fact_table}}
GROUP BY ALL
