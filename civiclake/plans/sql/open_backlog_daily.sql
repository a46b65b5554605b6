WITH tracked AS (
    SELECT
        agencia,
        data_criacao::DATE AS opened_on,
        if(valid, data_fechamento::DATE, NULL) AS closed_on
    FROM {{timed_requests}}
    WHERE data_criacao < as_of AND (valid OR status_analise = 'Em andamento')
),
calendar AS (
    SELECT agencia, unnest(range(min(opened_on), DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS day
    FROM tracked
    GROUP BY agencia
),
flows AS (
    SELECT agencia, day, coalesce(inflow, 0) AS opened, coalesce(outflow, 0) AS closed
    FROM calendar
    LEFT JOIN (SELECT agencia, opened_on AS day, count(*) AS inflow FROM tracked GROUP BY ALL)
        USING (agencia, day)
    LEFT JOIN (SELECT agencia, closed_on AS day, count(*) AS outflow FROM tracked GROUP BY ALL)
        USING (agencia, day)
)
SELECT *, sum(opened - closed) OVER (PARTITION BY agencia ORDER BY day)::BIGINT AS backlog
FROM flows
