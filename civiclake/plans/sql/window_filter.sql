SELECT unnest(source_row)
FROM {{staging_with_source}}
WHERE data_criacao >= '2010-01-01' AND data_criacao < '2024-12-31'
