WITH RECURSIVE requests AS MATERIALIZED (
    SELECT
        chave_unica, tipo_reclamacao, data_criacao,
        coordenada_x_estado::HUGEINT AS x, coordenada_y_estado::HUGEINT AS y
    FROM {{staging_table}}
    WHERE chave_unica IS NOT NULL
),
links AS MATERIALIZED (
    SELECT DISTINCT a.chave_unica AS one, b.chave_unica AS other
    FROM requests AS a JOIN requests AS b USING (tipo_reclamacao)
    WHERE a.x > 0 AND a.y > 0 AND b.x > 0 AND b.y > 0
        AND abs(epoch_us(a.data_criacao) - epoch_us(b.data_criacao)) <= 86400000000
        AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 90000
),
reach (chave_unica, origin) AS (
    SELECT chave_unica, chave_unica FROM requests
    UNION
    SELECT other, origin FROM reach JOIN links ON one = chave_unica WHERE origin < other
)
SELECT
    chave_unica,
    min(origin) AS incident_id,
    count(*) OVER (PARTITION BY min(origin)) AS incident_size
FROM reach
GROUP BY chave_unica
