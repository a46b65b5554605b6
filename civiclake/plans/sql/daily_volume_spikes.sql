WITH days AS (
    SELECT agencia, data_criacao::DATE AS day, count(*) AS requests
    FROM {{fact_table}}
    WHERE data_criacao IS NOT NULL
    GROUP BY ALL
),
baselines AS (
    SELECT
        this.*,
        coalesce(sum(earlier.requests), 0) AS total,
        coalesce(sum(earlier.requests * earlier.requests), 0) AS squares
    FROM days AS this
    LEFT JOIN days AS earlier
        ON earlier.agencia = this.agencia AND this.day - earlier.day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT
    agencia, day, requests,
    total / 28 AS baseline_mean,
    sqrt(28 * squares - total * total) / 28 AS baseline_sd
FROM baselines
WHERE day >= (SELECT min(day) + 28 FROM days)
    AND requests >= 3
    AND (28 * requests - total) * abs(28 * requests - total) > 9 * (28 * squares - total * total)
