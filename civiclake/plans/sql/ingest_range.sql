WITH months AS (
    SELECT year(data_criacao) AS year, month(data_criacao) AS month, count(*) AS month_records
    FROM {{raw_table}}
    WHERE data_criacao >= '2010-01-01' AND data_criacao < '2024-12-31'
    GROUP BY ALL
)
SELECT year, month, page_offset, least(50000, month_records - page_offset) AS records, month_records
FROM (SELECT *, unnest(range(0, month_records, 50000)) AS page_offset FROM months)
