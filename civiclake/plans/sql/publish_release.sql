WITH deduplicated AS MATERIALIZED (SELECT * EXCLUDE (chave_unica, copies) FROM {{dedupe_requests}}),
updated AS MATERIALIZED (SELECT * EXCLUDE (chave_unica, action, update_id) FROM {{upsert_requests}}),
earlier AS (WITH service_requests AS (FROM deduplicated) FROM {{report_figures}}),
later AS (WITH service_requests AS (FROM updated) FROM {{report_figures}})
SELECT
    coalesce(a.table_name, b.table_name) AS table_name,
    coalesce(a.group_value, b.group_value) AS group_value,
    coalesce(a.nome_agencia, b.nome_agencia) AS nome_agencia,
    if(a.count IS NULL, 'added', if(b.count IS NULL, 'removed', 'changed')) AS change,
    coalesce(a.count, 0) AS count_before, coalesce(b.count, 0) AS count_after,
    a.mean AS mean_before, b.mean AS mean_after
FROM earlier AS a
FULL JOIN later AS b
    ON a.table_name = b.table_name AND a.group_value = b.group_value
    AND a.nome_agencia IS NOT DISTINCT FROM b.nome_agencia
WHERE a.count IS DISTINCT FROM b.count OR a.mean IS DISTINCT FROM b.mean
