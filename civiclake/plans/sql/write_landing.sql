SELECT year(data_criacao) AS year, month(data_criacao) AS month, unnest(source_row)
FROM {{staging_with_source}}
WHERE data_criacao IS NOT NULL
