WITH texts AS (SELECT chave_unica, version, unnest(source_row) FROM {{request_versions}}),
steps AS (
    SELECT *, lag(now) OVER (PARTITION BY chave_unica, column_name ORDER BY version) AS earlier
    FROM texts
    UNPIVOT INCLUDE NULLS (now FOR column_name IN (COLUMNS(* EXCLUDE (chave_unica, version))))
    QUALIFY version > 1 AND now IS DISTINCT FROM earlier
)
SELECT
    column_name,
    count(now) FILTER (earlier IS NULL) AS filled,
    count(earlier) FILTER (now IS NULL) AS cleared,
    count(*) FILTER (now <> earlier) AS altered,
    count(DISTINCT chave_unica) AS requests
FROM {{declared_columns}} LEFT JOIN steps USING (column_name)
WHERE column_name <> 'unique_key'
GROUP BY ALL
