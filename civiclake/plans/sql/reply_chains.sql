-- The replies on each window's chain of pages, with their numbers of records.
WITH RECURSIVE csv_texts AS (
    SELECT reply_id AS id, body AS text FROM page_replies WHERE http_status = 200
),
sizes AS (
    SELECT id AS reply_id, count(*) FILTER (accepted) AS records
    FROM {{csv_records}}
    WHERE record > 1
    GROUP BY ALL
),
latest AS MATERIALIZED (
    SELECT * FROM page_replies LEFT JOIN sizes USING (reply_id)
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY run_id, load_month, page_offset)
),
chain AS (
    SELECT * FROM latest WHERE page_offset = 0
    UNION ALL
    SELECT latest.*
    FROM chain JOIN latest USING (run_id, load_month)
    WHERE chain.records IS NOT NULL
        AND chain.page_limit >= 1
        AND latest.page_offset = chain.page_offset::HUGEINT + chain.page_limit
)
SELECT * FROM chain
