WITH agencies AS (
    SELECT
        agencia,
        count(*) AS late_requests,
        count(*) FILTER (date_diff('month', data_criacao, fetched_at) > 0) AS after_month_end,
        list_sort(list(date_sub('hour', data_criacao, fetched_at))) AS lags
    FROM {{request_versions}}
    ANTI JOIN (SELECT chave_unica FROM {{raw_table}}) USING (chave_unica)
    WHERE version = 1 AND data_criacao <= fetched_at
    GROUP BY ALL
)
SELECT
    agencia, late_requests, after_month_end,
    lags[(50 * late_requests + 99) // 100] AS p50_hours,
    lags[(95 * late_requests + 99) // 100] AS p95_hours,
    lags[-1] AS max_hours
FROM agencies
