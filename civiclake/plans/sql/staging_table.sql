WITH raw AS {{raw_table}},
titled AS (
    -- A word is a run of other characters with the delimiter that ends it.
    SELECT
        *,
        array_to_string(list_transform(
            regexp_extract_all(
                lower(COLUMNS([
                    'tipo_reclamacao', 'bairro', 'tipo_canal_abertura', 'status', 'nome_agencia',
                    'descricao', 'tipo_local', 'endereco_incidente', 'nome_rua',
                    'rua_cruzamento_1', 'rua_cruzamento_2', 'intersecao_rua_1',
                    'intersecao_rua_2', 'tipo_endereco', 'cidade', 'ponto_referencia',
                    'tipo_instalacao', 'descricao_resolucao', 'conselho_comunitario',
                    'nome_instalacao_parque', 'bairro_parque', 'tipo_veiculo',
                    'bairro_empresa_taxi', 'local_retirada_taxi', 'nome_ponte_rodovia',
                    'direcao_ponte_rodovia', 'rampa_rodovia', 'segmento_ponte_rodovia',
                    'localizacao'
                ])),
                '(?s)[^ \t\n\f\r\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]*.?'),
            lambda word: upper(word[1]) || word[2:]), '') AS "title_\0"
    FROM raw
),
grouped AS (
    SELECT
        *,
        CASE
            WHEN status IN ('Closed', 'Closed - Testing') THEN 'Resolvido'
            WHEN status IN ('Cancel', 'Cancelled') THEN 'Cancelado'
            WHEN status IN ('Open', 'In Progress', 'Started', 'Assigned', 'Pending', 'Email Sent',
                'Unassigned', 'Draft') THEN 'Em andamento'
            WHEN status = 'Unspecified' THEN 'Não especificado'
        END AS listed_group,
        data_fechamento::DATE - data_criacao::DATE AS calendar_days
    FROM titled
)
SELECT
    COLUMNS('^(file_name|update_id|fetched_at|source_row|chave_unica)$'),
    data_criacao, data_fechamento, data_vencimento, data_atualizacao_resolucao, bbl,
    coordenada_x_estado, coordenada_y_estado, latitude, longitude,
    upper(if(agencia NOT IN ('N/A', 'Unspecified', 'UNKNOWN'), agencia, 'NÃO INFORMADO'))
        AS agencia,
    if(
        list_bool_or([
            contains(lower(tipo_reclamacao), fragment)
            FOR fragment IN ['eval(', 'compile(', '<', '>', '&quot;', '-->', '.php', '/']
        ])
        OR length(regexp_replace(tipo_reclamacao, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) < 3,
        NULL,
        title_tipo_reclamacao
    ) AS tipo_reclamacao,
    cep_incidente,
    nullif(regexp_extract(cep_incidente, '^[\s\v\x85\pZ]*(\d{1,5})[\s\v\x85\pZ]*$', 1), '')
        AS cep_incidente_padrao,
    if(coalesce(bairro, '') IN ('N/A', 'Unspecified', 'UNKNOWN', ''), 'Não informado', title_bairro)
        AS bairro,
    if(
        tipo_canal_abertura IN ('N/A', 'Unspecified', 'UNKNOWN', 'OTHER', ''),
        'Não informado',
        title_tipo_canal_abertura
    ) AS tipo_canal_abertura,
    coalesce(listed_group, 'Em andamento') AS status_analise,
    CASE
        WHEN listed_group IS DISTINCT FROM 'Resolvido'
            THEN coalesce(listed_group, 'Não especificado')
        WHEN calendar_days <= 7 THEN 'Rápida'
        WHEN calendar_days <= 30 THEN 'Média'
        ELSE 'Lenta'
    END AS categoria_tempo_resolucao,
    coalesce(title_status, 'Não Informado') AS status,
    coalesce(title_nome_agencia, 'Não Informado') AS nome_agencia,
    coalesce(title_descricao, 'Não Informado') AS descricao,
    coalesce(title_tipo_local, 'Não Informado') AS tipo_local,
    coalesce(title_endereco_incidente, 'Não Informado') AS endereco_incidente,
    coalesce(title_nome_rua, 'Não Informado') AS nome_rua,
    coalesce(title_rua_cruzamento_1, 'Não Informado') AS rua_cruzamento_1,
    coalesce(title_rua_cruzamento_2, 'Não Informado') AS rua_cruzamento_2,
    coalesce(title_intersecao_rua_1, 'Não Informado') AS intersecao_rua_1,
    coalesce(title_intersecao_rua_2, 'Não Informado') AS intersecao_rua_2,
    coalesce(title_tipo_endereco, 'Não Informado') AS tipo_endereco,
    coalesce(title_cidade, 'Não Informado') AS cidade,
    coalesce(title_ponto_referencia, 'Não Informado') AS ponto_referencia,
    coalesce(title_tipo_instalacao, 'Não Informado') AS tipo_instalacao,
    coalesce(title_descricao_resolucao, 'Não Informado') AS descricao_resolucao,
    coalesce(title_conselho_comunitario, 'Não Informado') AS conselho_comunitario,
    coalesce(title_nome_instalacao_parque, 'Não Informado') AS nome_instalacao_parque,
    coalesce(title_bairro_parque, 'Não Informado') AS bairro_parque,
    coalesce(title_tipo_veiculo, 'Não Informado') AS tipo_veiculo,
    coalesce(title_bairro_empresa_taxi, 'Não Informado') AS bairro_empresa_taxi,
    coalesce(title_local_retirada_taxi, 'Não Informado') AS local_retirada_taxi,
    coalesce(title_nome_ponte_rodovia, 'Não Informado') AS nome_ponte_rodovia,
    coalesce(title_direcao_ponte_rodovia, 'Não Informado') AS direcao_ponte_rodovia,
    coalesce(title_rampa_rodovia, 'Não Informado') AS rampa_rodovia,
    coalesce(title_segmento_ponte_rodovia, 'Não Informado') AS segmento_ponte_rodovia,
    coalesce(title_localizacao, 'Não Informado') AS localizacao
FROM grouped
