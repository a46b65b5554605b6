-- The rows of the six trusted reports in one layout.
SELECT
    'agency_volume_and_time' AS table_name, agencia AS group_value, nome_agencia,
    total_reclamacoes AS count, tempo_medio_resolucao_dias AS mean
FROM {{agency_volume_and_time}}
UNION ALL SELECT 'agency_slow_cases', *, NULL FROM {{agency_slow_cases}}
UNION ALL SELECT 'count_by_agency', *, NULL FROM {{count_by_agency}}
UNION ALL SELECT 'count_by_status', status_reclamacao, NULL, total, NULL FROM {{count_by_status}}
UNION ALL SELECT 'count_by_borough', bairro, NULL, total_reclamacoes, NULL FROM {{count_by_borough}}
UNION ALL
SELECT 'count_by_type', tipo_reclamacao, NULL, total_reclamacoes, NULL FROM {{count_by_type}}
