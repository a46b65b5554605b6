WITH ranked AS (
    SELECT
        chave_unica, source_row,
        count(*) OVER (PARTITION BY chave_unica) AS copies,
        row_number() OVER (
            PARTITION BY chave_unica
            ORDER BY
                data_atualizacao_resolucao DESC NULLS LAST,
                -- The mark makes null sort below every text.
                [coalesce('+' || text, '') FOR text IN (to_json(source_row) ->> '$.*')] DESC
        ) AS place
    FROM {{staging_with_source}}
    WHERE chave_unica IS NOT NULL
)
SELECT chave_unica, copies, unnest(source_row) FROM ranked WHERE place = 1
