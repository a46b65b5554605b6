WITH landed AS {{read_landing}},
numbered AS (
    SELECT row_number() OVER (PARTITION BY row(*COLUMNS(* EXCLUDE (file_name)))) AS copy, *
    FROM landed
)
SELECT
    date_trunc('month', data_criacao)::DATE AS month_start,
    count(DISTINCT file_name) AS source_files,
    count(*) AS records,
    count(*) FILTER (copy = 1) AS stored_records
FROM (WITH service_requests AS (FROM numbered) FROM {{raw_table}})
GROUP BY ALL
