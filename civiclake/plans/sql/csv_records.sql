-- The records of csv_texts (id, text) as lists of fields; record 1 is the header.
WITH tokenised AS (
    SELECT id, regexp_extract_all(text || chr(10), '("(?:[^"]|"")*"|[^,\r\n]*)(,|\r?\n)') AS tokens
    FROM csv_texts
),
tokens AS (
    SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM tokenised
),
fields AS (
    SELECT
        id, place,
        regexp_replace(token, '(,|\r?\n)$', '') AS field,
        count(*) FILTER (token[-1] <> ',') OVER (
            PARTITION BY id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
    FROM tokens
)
SELECT
    id,
    row_number() OVER (PARTITION BY id ORDER BY line) AS record,
    list(if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(field, '')) ORDER BY place)
        AS f,
    len(list_filter(f[42:], lambda extra: extra <> '')) = 0 AS accepted
FROM fields
GROUP BY id, line
HAVING count(*) > 1 OR max(field) <> ''
