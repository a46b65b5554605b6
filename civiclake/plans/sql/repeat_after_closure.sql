WITH requests AS (
    SELECT * FROM {{timed_requests}} WHERE bbl IS NOT NULL AND tipo_reclamacao IS NOT NULL
),
closures AS (
    SELECT
        agencia, tipo_reclamacao,
        EXISTS (
            FROM requests AS later
            WHERE later.bbl = closure.bbl
                AND later.tipo_reclamacao = closure.tipo_reclamacao
                AND later.data_criacao > closure.data_fechamento
                AND later.data_criacao <= closure.data_fechamento + INTERVAL 720 HOUR
        ) AS returned
    FROM requests AS closure
    WHERE valid
)
SELECT
    agencia, tipo_reclamacao,
    count(*) AS closures,
    count(*) FILTER (returned) AS came_back,
    avg(returned::INT) AS repeat_rate
FROM closures
GROUP BY ALL
