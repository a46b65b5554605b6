-- Each delivery of the feed once, staged and timed, with its landed texts as source_row.
WITH service_requests AS (
    SELECT DISTINCT struct_pack(*COLUMNS(* EXCLUDE (update_id, fetched_at))) AS source_row, *
    FROM request_updates
)
SELECT * FROM {{timed_requests}}
