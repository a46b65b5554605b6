WITH ends AS (
    SELECT
        run_id, load_month,
        arg_max(
            CASE
                WHEN http_status IS NULL THEN 'timed_out'
                WHEN http_status <> 200 THEN 'failed'
                WHEN records IS NULL THEN 'complete'
                ELSE 'stopped'
            END,
            page_offset
        ) AS outcome,
        count(records) AS pages,
        sum(records) AS records
    FROM {{reply_chains}}
    GROUP BY run_id, load_month
),
answered AS (SELECT run_id, load_month, count(*) AS replies FROM page_replies GROUP BY ALL)
SELECT
    run_id, window_start,
    coalesce(outcome, 'not_started') AS outcome,
    coalesce(pages, 0) AS pages,
    coalesce(records, 0)::BIGINT AS records,
    coalesce(replies, 0) AS replies
FROM (SELECT *, strftime(window_start, '%Y-%m') AS load_month FROM {{month_windows}})
LEFT JOIN ends USING (run_id, load_month)
LEFT JOIN answered USING (run_id, load_month)
