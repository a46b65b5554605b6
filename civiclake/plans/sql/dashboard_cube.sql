SELECT
    grouping(ano, bairro, agencia, tipo_canal_abertura) AS rolled_up,
    ano, bairro, agencia, tipo_canal_abertura,
    count(*) AS total_reclamacoes,
    count(*) FILTER (status_reclamacao = 'Resolvido') AS resolved,
    count(*) FILTER (categoria_tempo_resolucao = 'Lenta') AS casos_lentos,
    avg(dias_para_resolver) AS mean_days
FROM {{fact_table}}
GROUP BY CUBE (ano, bairro, agencia, tipo_canal_abertura)
HAVING count(*) > 0
