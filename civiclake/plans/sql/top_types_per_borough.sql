SELECT
    ano, bairro,
    row_number() OVER (PARTITION BY ano, bairro ORDER BY count(*) DESC, tipo_reclamacao) AS place,
    tipo_reclamacao,
    count(*) AS total_reclamacoes,
    count(*) / sum(count(*)) OVER (PARTITION BY ano, bairro) AS share
FROM {{fact_table}}
WHERE ano IS NOT NULL AND tipo_reclamacao IS NOT NULL
GROUP BY ano, bairro, tipo_reclamacao
QUALIFY place <= 10
