SELECT
    min(data_criacao) AS min_created_date,
    max(data_criacao) AS max_created_date,
    count(*) AS total_registros
FROM {{raw_table}}
