SELECT
    chave_unica, data_criacao, agencia,
    concat_ws(
        ',',
        if(chave_unica IS NULL, 'key_missing', NULL),
        if(count(chave_unica) OVER (PARTITION BY chave_unica) > 1, 'key_repeated', NULL),
        if(data_criacao IS NULL, 'created_missing', NULL),
        if(micros < 0, 'closed_before_created', NULL),
        if(data_fechamento IS NOT NULL AND NOT believable, 'closed_out_of_range', NULL),
        if(status_analise = 'Resolvido' AND data_fechamento IS NULL,
            'resolved_without_close', NULL),
        if(tipo_reclamacao IS NULL, 'type_missing', NULL),
        if(cep_incidente IS NOT NULL AND cep_incidente_padrao IS NULL, 'zip_invalid', NULL)
    ) AS reasons
FROM {{timed_requests}}
QUALIFY reasons <> ''
