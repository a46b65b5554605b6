SELECT tipo_reclamacao, count(tipo_reclamacao) AS total_reclamacoes
FROM {{staging_table}}
GROUP BY ALL
HAVING total_reclamacoes > 0
