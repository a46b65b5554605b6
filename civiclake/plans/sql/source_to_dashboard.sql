WITH landed AS {{window_filter}}
SELECT
    ano, agencia, bairro, status_reclamacao, categoria_tempo_resolucao, tipo_canal_abertura,
    count(*) AS total_reclamacoes,
    sum(dias_para_resolver)::BIGINT AS total_days
FROM (WITH service_requests AS (FROM landed) FROM {{fact_table}})
GROUP BY ALL
