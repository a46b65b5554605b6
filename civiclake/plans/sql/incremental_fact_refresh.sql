WITH records AS (
    SELECT
        *,
        fetched_at < '2024-10-01' AND replaced_at >= '2024-10-01' AS is_before,
        replaced_at = 'infinity' AS is_after
    FROM {{record_validity}}
)
SELECT
    date_trunc('month', data_criacao)::DATE AS month_start,
    bool_or(is_before <> is_after) AS rewritten,
    count(*) FILTER (is_before) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    count(*) FILTER (is_after AND trusted_class = 'Lenta') AS slow_after,
    coalesce(sum(days) FILTER (is_after), 0)::BIGINT AS days_after
FROM records
WHERE is_before OR is_after
GROUP BY ALL
