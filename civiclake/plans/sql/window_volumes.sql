SELECT
    run_id, window_start, window_end,
    count(data_criacao) AS records,
    ceil(count(data_criacao) / 50000)::BIGINT AS pages
FROM {{month_windows}}
LEFT JOIN {{raw_table}} ON data_criacao >= window_start AND data_criacao < window_end
GROUP BY ALL
