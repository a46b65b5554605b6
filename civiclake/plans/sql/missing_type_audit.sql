SELECT tipo_reclamacao, count(*) AS quantidade
FROM {{fact_table}}
WHERE coalesce(tipo_reclamacao, '') = ''
GROUP BY ALL
