WITH service_requests AS MATERIALIZED (SELECT * EXCLUDE (file_name) FROM {{read_landing}}),
measured (table_name, row_count, column_count, total) AS (
    SELECT 'raw_table', count(*), 41, count(chave_unica) FROM {{raw_table}}
    UNION ALL
    SELECT 'staging_table', count(*), 44, count(tipo_reclamacao) FROM {{staging_table}}
    UNION ALL
    SELECT 'resolution_table', count(*), 5, sum(dias_para_resolver) FROM {{resolution_table}}
    UNION ALL
    SELECT 'fact_table', count(*), 12, sum(dias_para_resolver) FROM {{fact_table}}
    UNION ALL
    SELECT 'count_by_type', count(*), 2, sum(total_reclamacoes) FROM {{count_by_type}}
    UNION ALL
    SELECT 'count_by_borough', count(*), 2, sum(total_reclamacoes) FROM {{count_by_borough}}
    UNION ALL
    SELECT 'count_by_status', count(*), 2, sum(total) FROM {{count_by_status}}
    UNION ALL
    SELECT 'count_by_agency', count(*), 3, sum(total_reclamacoes) FROM {{count_by_agency}}
    UNION ALL
    SELECT 'agency_volume_and_time', count(*), 4, sum(total_reclamacoes)
    FROM {{agency_volume_and_time}}
    UNION ALL
    SELECT 'agency_slow_cases', count(*), 3, sum(casos_lentos) FROM {{agency_slow_cases}}
)
SELECT
    table_name, row_count, column_count::BIGINT AS column_count,
    coalesce(total, 0)::BIGINT AS control_total
FROM measured
