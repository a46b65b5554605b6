WITH placed AS (
    SELECT
        cell_feet,
        coordenada_x_estado // cell_feet AS cell_x,
        coordenada_y_estado // cell_feet AS cell_y,
        status_analise, tipo_reclamacao,
        count(tipo_reclamacao) OVER (PARTITION BY cell_feet, cell_x, cell_y, tipo_reclamacao)
            AS of_type
    FROM (SELECT *, unnest([500, 2000, 8000])::BIGINT AS cell_feet FROM {{staging_table}})
    WHERE coordenada_x_estado > 0 AND coordenada_y_estado > 0
)
SELECT
    cell_feet, cell_x, cell_y,
    count(*) AS requests,
    count(*) FILTER (status_analise = 'Em andamento') AS in_progress,
    first(tipo_reclamacao ORDER BY of_type DESC, tipo_reclamacao) AS top_type
FROM placed
GROUP BY ALL
