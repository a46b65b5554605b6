WITH months AS (
    SELECT tipo_reclamacao, date_trunc('month', data_criacao)::DATE AS month_start, count(*) AS n
    FROM {{fact_table}}
    WHERE tipo_reclamacao IS NOT NULL AND data_criacao IS NOT NULL
    GROUP BY ALL
)
SELECT
    tipo_reclamacao, this.month_start,
    this.n AS total_reclamacoes,
    max(if(date_diff('month', other.month_start, this.month_start) = 1, other.n, 0))
        AS previous_month,
    max(if(date_diff('month', other.month_start, this.month_start) = 12, other.n, 0)) AS year_ago,
    sum(other.n) FILTER (year(other.month_start) = year(this.month_start))::BIGINT AS year_to_date,
    this.n / nullif(year_ago, 0) AS year_ratio
FROM months AS this JOIN months AS other USING (tipo_reclamacao)
WHERE other.month_start <= this.month_start
GROUP BY tipo_reclamacao, this.month_start, this.n
