WITH requested AS (
    SELECT unnest(range(window_start, window_end, INTERVAL 1 DAY))::DATE AS day, outcome
    FROM {{month_windows}} JOIN {{paging_outcomes}} USING (run_id, window_start)
),
lacking AS (
    SELECT day, day - row_number() OVER (ORDER BY day)::INT AS stretch
    FROM requested
    GROUP BY day
    HAVING NOT bool_or(outcome = 'complete')
)
SELECT min(day) AS gap_start, max(day) + 1 AS gap_end
FROM lacking
GROUP BY stretch, date_trunc('month', day)
