SELECT
    chave_unica, agencia, nome_agencia, bairro, tipo_reclamacao,
    status_analise AS status_reclamacao, data_criacao, data_fechamento, ano,
    days AS dias_para_resolver, trusted_class AS categoria_tempo_resolucao,
    if(chave_unica IS NULL, NULL, min(tipo_canal_abertura) OVER (PARTITION BY chave_unica))
        AS tipo_canal_abertura
FROM {{timed_requests}}
