WITH csv_texts AS {{landed_csv_texts}},
records AS MATERIALIZED {{csv_records}},
headers AS (
    SELECT
        id,
        list_transform(f, lambda name: translate(
            coalesce(name, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )) AS found,
        (SELECT list(column_name ORDER BY position) FROM {{declared_columns}}) AS declared
    FROM records
    WHERE record = 1 AND id IN (SELECT file_name FROM {{header_drift_audit}})
),
field_lists AS (
    SELECT id, list_transform(declared, lambda name, place: CASE
        WHEN list_contains(found, name) THEN f[list_position(found, name)]
        WHEN NOT list_contains(declared, found[place]) THEN f[place]
    END) AS f
    FROM records JOIN headers USING (id)
    WHERE record > 1 AND len(list_filter(f[len(found) + 1:], lambda extra: extra <> '')) = 0
)
SELECT * RENAME (id AS file_name) FROM {{named_fields}}
