WITH periods AS (
    SELECT
        run_id,
        CASE WHEN regexp_full_match(COLUMNS('(.*)_text'), '\d\d?/\d\d?/\d{4}')
                AND COLUMNS('(.*)_text') NOT LIKE '%0000'
            THEN try_strptime(COLUMNS('(.*)_text'), '%d/%m/%Y') END AS "period_\1"
    FROM backfill_runs
),
months AS (
    SELECT
        *,
        unnest(range(date_trunc('month', period_start), period_end, INTERVAL 1 MONTH)) AS first_day
    FROM periods
    WHERE period_start < period_end
)
SELECT
    run_id,
    greatest(first_day, period_start) AS window_start,
    least(first_day + INTERVAL 1 MONTH, period_end) AS window_end
FROM months
