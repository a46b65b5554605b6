WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS source_row, * FROM service_requests),
written AS (WITH service_requests AS (FROM numbered) FROM {{rename_columns}}),
cleaned AS (
    WITH service_requests AS (FROM numbered)
    SELECT
        source_row, status, nome_agencia, descricao, tipo_local, endereco_incidente, nome_rua,
        rua_cruzamento_1, rua_cruzamento_2, intersecao_rua_1, intersecao_rua_2, tipo_endereco,
        cidade, ponto_referencia, tipo_instalacao, descricao_resolucao, conselho_comunitario,
        nome_instalacao_parque, bairro_parque, tipo_veiculo, bairro_empresa_taxi,
        local_retirada_taxi, nome_ponte_rodovia, direcao_ponte_rodovia, rampa_rodovia,
        segmento_ponte_rodovia, localizacao
    FROM {{staging_table}}
)
SELECT column_name, clean_value, count(*) AS requests, count(DISTINCT raw_value) AS spellings
FROM (FROM cleaned UNPIVOT (clean_value FOR column_name IN (COLUMNS(* EXCLUDE (source_row)))))
LEFT JOIN (FROM written UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (source_row)))))
    USING (source_row, column_name)
GROUP BY ALL
