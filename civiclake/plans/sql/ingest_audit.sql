WITH csv_texts AS {{landed_csv_texts}},
counts AS (
    SELECT
        id AS file_name,
        count(*) FILTER (record > 1 AND accepted) AS records,
        count(*) FILTER (record > 1 AND NOT accepted) AS rejected
    FROM csv_texts LEFT JOIN {{csv_records}} USING (id)
    GROUP BY ALL
)
SELECT
    file_name, year(month_start) AS year, month(month_start) AS month, page_offset,
    records, rejected,
    if(month_start IS NULL, NULL, count(*) OVER same_month) AS month_pages,
    if(month_start IS NULL, NULL, sum(records) OVER same_month)::BIGINT AS month_records
FROM counts LEFT JOIN {{landed_pages}} USING (file_name)
WINDOW same_month AS (PARTITION BY month_start)
