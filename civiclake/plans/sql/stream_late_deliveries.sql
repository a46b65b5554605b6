SELECT
    update_id, chave_unica, fetched_at,
    max(fetched_at) OVER (ORDER BY update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS high_mark
FROM {{staged_deliveries}}
QUALIFY fetched_at < high_mark - INTERVAL 168 HOUR
