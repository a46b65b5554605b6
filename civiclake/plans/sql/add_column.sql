SELECT * REPLACE (NULL::VARCHAR AS tipo_canal_abertura) FROM {{fact_table}}
