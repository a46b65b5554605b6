WITH winners AS (
    SELECT unnest(arg_max(source_row, version)) FROM {{request_versions}} GROUP BY chave_unica
)
SELECT * FROM (WITH service_requests AS (FROM winners) FROM {{fact_table}})
