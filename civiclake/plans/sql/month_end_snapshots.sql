WITH known AS (
    SELECT first_day::DATE AS month_start, agencia, status_analise
    FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)
        AS months (first_day)
    JOIN {{request_versions}} ON fetched_at < first_day + INTERVAL 1 MONTH
    QUALIFY version = max(version) OVER (PARTITION BY first_day, chave_unica)
)
SELECT *, count(*) AS requests FROM known GROUP BY ALL
