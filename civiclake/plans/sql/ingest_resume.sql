WITH offered AS (
    SELECT date_trunc('month', data_criacao)::DATE AS month_start, count(*) AS source_records
    FROM {{raw_table}}
    GROUP BY ALL
),
held AS (
    SELECT month_start, count(*) AS old_records
    FROM {{read_landing}} JOIN {{landed_pages}} USING (file_name)
    GROUP BY ALL
)
SELECT
    year(month_start) AS year,
    month(month_start) AS month,
    if(stored_pages IS NULL, 'loaded', if(resume_offset = 25 * stored_pages, 'kept', 'replaced'))
        AS action,
    coalesce(stored_pages, 0) AS pages_before,
    coalesce(if(action = 'kept', old_records, source_records), 0) AS records
FROM offered FULL JOIN {{landed_months}} USING (month_start) LEFT JOIN held USING (month_start)
WHERE month_start >= '2010-01-01' AND month_start < '2025-01-01'
