WITH requests AS (
    SELECT bbl, tipo_reclamacao, data_criacao::DATE AS day
    FROM {{staging_table}}
    WHERE bbl IS NOT NULL AND data_criacao IS NOT NULL
),
counted AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY bbl ORDER BY day RANGE BETWEEN CURRENT ROW AND INTERVAL 29 DAY FOLLOWING
        ) AS in_span,
        count(tipo_reclamacao) OVER (PARTITION BY bbl, tipo_reclamacao) AS of_type
    FROM requests
)
SELECT
    bbl,
    count(*) AS requests,
    max(in_span) AS peak_requests,
    first(day ORDER BY in_span DESC, day) AS peak_start,
    first(tipo_reclamacao ORDER BY of_type DESC, tipo_reclamacao) AS top_type
FROM counted
GROUP BY ALL
HAVING peak_requests >= 5
