WITH seen AS (
    SELECT bbl, tipo_reclamacao AS type, count(*) OVER (PARTITION BY tipo_reclamacao) AS lots
    FROM (SELECT DISTINCT bbl, tipo_reclamacao FROM {{staging_table}})
    WHERE bbl IS NOT NULL AND tipo_reclamacao IS NOT NULL
)
SELECT
    a.type AS type_a, b.type AS type_b, a.lots AS lots_a, b.lots AS lots_b,
    count(*) AS lots_both,
    count(*) * (SELECT count(DISTINCT bbl) FROM seen) / (a.lots * b.lots) AS lift
FROM seen AS a JOIN seen AS b ON a.bbl = b.bbl AND a.type < b.type
GROUP BY a.type, b.type, a.lots, b.lots
HAVING lots_both >= 3
