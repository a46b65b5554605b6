SELECT
    chave_unica,
    count(chave_unica) AS copies,
    count(DISTINCT source_row) AS variants,
    count(DISTINCT status_analise) AS status_groups,
    count(DISTINCT agencia) AS agencies,
    count(DISTINCT tipo_canal_abertura) AS channels
FROM {{staging_with_source}}
GROUP BY ALL
HAVING copies > 1
