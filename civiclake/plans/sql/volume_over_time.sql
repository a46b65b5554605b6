SELECT grain, date_trunc(grain, data_criacao)::DATE AS period_start, count(*) AS total_reclamacoes
FROM (SELECT data_criacao, unnest(['year', 'month']) AS grain FROM {{fact_table}})
GROUP BY ALL
