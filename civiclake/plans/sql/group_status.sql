SELECT
    source_row.status AS status,
    status_analise,
    -- Only an unlisted status is in progress for one rule and unspecified for the other.
    status_analise <> 'Em andamento' OR categoria_tempo_resolucao = 'Em andamento' AS listed,
    count(*) AS requests
FROM {{staging_with_source}}
GROUP BY ALL
