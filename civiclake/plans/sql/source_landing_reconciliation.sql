WITH offered AS {{staging_with_source}},
landed_texts AS (SELECT * EXCLUDE (file_name) FROM {{read_landing}}),
landed AS (WITH service_requests AS (FROM landed_texts) FROM {{staging_with_source}}),
source_keys AS (
    SELECT
        chave_unica,
        count(*) AS source_count,
        bool_or(date_trunc('month', data_criacao) IN (SELECT month_start FROM {{landed_pages}}))
            AS due
    FROM offered
    GROUP BY chave_unica
),
landed_keys AS (SELECT chave_unica, count(*) AS landed_count FROM landed GROUP BY ALL),
altered AS (
    SELECT chave_unica, source_row FROM landed EXCEPT SELECT chave_unica, source_row FROM offered
),
judged AS (
    SELECT
        chave_unica,
        CASE
            WHEN landed_count IS NULL AND due THEN 'missing'
            WHEN source_count IS NULL THEN 'withdrawn'
            WHEN chave_unica IN (SELECT chave_unica FROM altered) THEN 'different'
            WHEN landed_count > source_count THEN 'repeated'
        END AS verdict,
        coalesce(source_count, 0) AS source_rows,
        coalesce(landed_count, 0) AS landed_rows
    FROM source_keys FULL JOIN landed_keys USING (chave_unica)
)
SELECT * FROM judged WHERE chave_unica IS NOT NULL AND verdict IS NOT NULL
