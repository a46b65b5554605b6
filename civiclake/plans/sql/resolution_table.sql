SELECT
    chave_unica, data_criacao, data_fechamento, days AS dias_para_resolver,
    trusted_class AS categoria_tempo_resolucao
FROM {{timed_requests}}
