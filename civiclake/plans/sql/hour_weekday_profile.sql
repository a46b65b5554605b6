WITH counts AS (
    SELECT
        tipo_canal_abertura, isodow(data_criacao) AS weekday, hour(data_criacao) AS hour,
        count(*) AS requests
    FROM {{fact_table}}
    WHERE data_criacao IS NOT NULL
    GROUP BY ALL
)
SELECT *, requests / sum(requests) OVER (PARTITION BY tipo_canal_abertura) AS share FROM counts
