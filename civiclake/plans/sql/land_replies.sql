WITH csv_texts AS (SELECT reply_id AS id, body AS text FROM page_replies WHERE http_status = 200),
overlong AS (
    SELECT id AS reply_id, count(*) FILTER (record > 1 AND NOT accepted) AS rejected
    FROM {{csv_records}}
    GROUP BY ALL
)
SELECT
    run_id,
    'requests_' || replace(load_month, '-', '_') || '_offset_' || page_offset || '.csv' AS file_name,
    body AS content, records, rejected,
    count(*) FILTER (http_status = 200 AND records IS NULL) OVER (PARTITION BY run_id, load_month)
        > 0 AS window_complete
FROM (SELECT run_id, strftime(window_start, '%Y-%m') AS load_month FROM {{month_windows}})
JOIN {{reply_chains}} USING (run_id, load_month)
LEFT JOIN overlong USING (reply_id)
QUALIFY records IS NOT NULL
