WITH tagged AS (SELECT request AS texts, * FROM service_requests AS request),
typed AS (WITH service_requests AS (FROM tagged) FROM {{cast_columns}}),
names AS (
    SELECT column_name FROM {{declared_columns}}
    WHERE regexp_full_match(column_name, 'unique_key|bbl|._coord.*|.*itude|.*_date')
),
counts AS (
    SELECT
        column_name,
        to_json(texts) ->> column_name AS text,
        (to_json(typed) ->> column_name) IS NOT NULL AS parses,
        count(*) AS n
    FROM typed, names
    GROUP BY ALL
)
SELECT
    column_name,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS missing,
    coalesce(sum(n) FILTER (parses), 0)::BIGINT AS parsed,
    coalesce(sum(n) FILTER (text IS NOT NULL AND NOT parses), 0)::BIGINT AS failed,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL AND NOT parses) AS top_failure
FROM names LEFT JOIN counts USING (column_name)
GROUP BY ALL
