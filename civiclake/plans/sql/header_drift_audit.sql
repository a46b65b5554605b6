WITH csv_texts AS {{landed_csv_texts}},
declared AS {{declared_columns}},
positions AS (
    SELECT id AS file_name, f, unnest(range(1, greatest(len(f), 41) + 1)) AS position
    FROM {{csv_records}}
    WHERE record = 1
),
compared AS (
    SELECT
        file_name, position, column_name AS expected,
        if(position <= len(f), coalesce(f[position], ''), NULL) AS found
    FROM positions LEFT JOIN declared USING (position)
)
SELECT
    *,
    CASE
        WHEN found IS NULL THEN 'missing'
        WHEN expected IS NULL THEN 'extra'
        WHEN found IN (SELECT column_name FROM declared) THEN 'moved'
        ELSE 'renamed'
    END AS kind
FROM compared
WHERE expected IS DISTINCT FROM found
