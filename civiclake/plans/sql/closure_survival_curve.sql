WITH spells AS (
    SELECT agencia, valid, if(valid, days, date_sub('day', data_criacao, as_of)) AS elapsed_days
    FROM {{timed_requests}}
    WHERE valid OR (status_analise = 'Em andamento' AND data_criacao <= as_of)
),
steps AS (
    SELECT
        agencia, elapsed_days,
        sum(count(*)) OVER (PARTITION BY agencia ORDER BY elapsed_days DESC)::BIGINT AS at_risk,
        count(*) FILTER (valid) AS closures
    FROM spells
    GROUP BY agencia, elapsed_days
)
SELECT
    *,
    product(1 - closures / at_risk) OVER (PARTITION BY agencia ORDER BY elapsed_days) AS still_open
FROM steps
WHERE closures > 0
