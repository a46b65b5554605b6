SELECT column_name, raw_value, clean_value, count(*) AS requests
FROM (
    SELECT
        unnest(['agency', 'borough', 'open_data_channel_type']) AS column_name,
        unnest([source_row.agency, source_row.borough, source_row.open_data_channel_type])
            AS raw_value,
        unnest([agencia, bairro, tipo_canal_abertura]) AS clean_value
    FROM {{staging_with_source}}
)
GROUP BY ALL
