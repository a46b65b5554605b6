WITH pages AS (
    SELECT * FROM {{reply_chains}}
    QUALIFY bool_or(http_status = 200 AND records IS NULL) OVER (PARTITION BY run_id, load_month)
),
csv_texts AS (SELECT reply_id AS id, body AS text FROM pages)
SELECT run_id, load_month, page_offset, parsed.* EXCLUDE (id)
FROM pages JOIN {{accepted_records}} AS parsed ON id = reply_id
