SELECT
    ano, bairro,
    count(*) AS total_reclamacoes,
    count(*) / sum(count(*)) OVER (PARTITION BY ano) AS year_share
FROM {{fact_table}}
GROUP BY ano, bairro
