SELECT chave_unica, min(tipo_canal_abertura) AS tipo_canal_abertura
FROM {{staging_table}}
GROUP BY ALL
