SELECT
    agencia, ano,
    count(*) AS with_due,
    count(*) FILTER (valid AND data_fechamento <= data_vencimento) AS on_time,
    count(*) FILTER (valid AND data_fechamento > data_vencimento) AS late,
    count(*) FILTER (NOT valid AND status_analise = 'Em andamento' AND data_vencimento < as_of)
        AS overdue,
    on_time / nullif(on_time + late + overdue, 0) AS on_time_rate
FROM {{timed_requests}}
WHERE data_vencimento >= data_criacao
GROUP BY agencia, ano
