SELECT * RENAME (
    unique_key AS chave_unica,
    created_date AS data_criacao,
    closed_date AS data_fechamento,
    agency AS agencia,
    agency_name AS nome_agencia,
    complaint_type AS tipo_reclamacao,
    descriptor AS descricao,
    location_type AS tipo_local,
    incident_zip AS cep_incidente,
    incident_address AS endereco_incidente,
    street_name AS nome_rua,
    cross_street_1 AS rua_cruzamento_1,
    cross_street_2 AS rua_cruzamento_2,
    intersection_street_1 AS intersecao_rua_1,
    intersection_street_2 AS intersecao_rua_2,
    address_type AS tipo_endereco,
    city AS cidade,
    landmark AS ponto_referencia,
    facility_type AS tipo_instalacao,
    due_date AS data_vencimento,
    resolution_description AS descricao_resolucao,
    resolution_action_updated_date AS data_atualizacao_resolucao,
    community_board AS conselho_comunitario,
    borough AS bairro,
    x_coordinate_state_plane AS coordenada_x_estado,
    y_coordinate_state_plane AS coordenada_y_estado,
    open_data_channel_type AS tipo_canal_abertura,
    park_facility_name AS nome_instalacao_parque,
    park_borough AS bairro_parque,
    vehicle_type AS tipo_veiculo,
    taxi_company_borough AS bairro_empresa_taxi,
    taxi_pick_up_location AS local_retirada_taxi,
    bridge_highway_name AS nome_ponte_rodovia,
    bridge_highway_direction AS direcao_ponte_rodovia,
    road_ramp AS rampa_rodovia,
    bridge_highway_segment AS segmento_ponte_rodovia,
    location AS localizacao
)
FROM service_requests
