WITH gaps AS (
    SELECT
        bbl, data_criacao,
        data_criacao - INTERVAL 12 HOUR
            > lag(data_criacao) OVER (PARTITION BY bbl ORDER BY data_criacao)
            AS after_gap
    FROM {{raw_table}}
    WHERE bbl IS NOT NULL AND data_criacao IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY bbl ORDER BY data_criacao) AS burst
    FROM gaps
)
SELECT
    bbl,
    min(data_criacao) AS first_created,
    max(data_criacao) AS last_created,
    count(*) AS requests
FROM numbered
GROUP BY bbl, burst
HAVING requests >= 3
