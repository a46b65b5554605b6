WITH closures AS (
    SELECT
        agencia, bairro,
        micros / 3600000000 AS hours,
        avg(micros / 3600000000) OVER (PARTITION BY tipo_reclamacao) AS type_hours
    FROM {{timed_requests}}
    WHERE valid AND tipo_reclamacao IS NOT NULL
)
SELECT
    agencia, bairro,
    count(*) AS closures,
    avg(hours) AS mean_hours,
    avg(type_hours) AS expected_hours,
    avg(hours) / nullif(avg(type_hours), 0) AS ratio
FROM closures
GROUP BY ALL
