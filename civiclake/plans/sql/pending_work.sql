SELECT
    run_id, window_start, window_end,
    if(month_start IS NULL, 'absent', 'broken') AS state,
    coalesce(stored_pages, 0) AS stored_pages,
    coalesce(resume_offset, 0) AS resume_offset
FROM {{month_windows}}
LEFT JOIN {{landed_months}} ON month_start = date_trunc('month', window_start)
WHERE month_start IS NULL OR resume_offset <> 25 * stored_pages
