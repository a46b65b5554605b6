WITH explained AS (
    SELECT
        agencia, nome_agencia,
        count(*) AS counted,
        count(*) FILTER (copies = 0) AS keyless,
        sum(greatest(copies - 1, 0))::BIGINT AS surplus
    FROM (
        SELECT *, count(chave_unica) OVER (PARTITION BY chave_unica) AS copies
        FROM {{staging_table}}
    )
    GROUP BY ALL
)
SELECT agencia, nome_agencia, counted, coalesce(total_reclamacoes, 0) AS paired, keyless, surplus
FROM explained LEFT JOIN {{agency_volume_and_time}} USING (agencia, nome_agencia)
