WITH RECURSIVE types AS MATERIALIZED (
    SELECT
        *,
        lower(regexp_replace(tipo_reclamacao, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS text
    FROM {{count_by_type}}
),
links AS MATERIALIZED (
    -- levenshtein counts bytes, so it only narrows the search; the edit is checked on code points.
    SELECT a.tipo_reclamacao AS one, b.tipo_reclamacao AS other
    FROM types AS a JOIN types AS b ON levenshtein(a.text, b.text) <= 4
    WHERE list_bool_or([
        a.text[:i - 1] || a.text[i + 1:] IN (b.text, b.text[:i - 1] || b.text[i + 1:])
            OR a.text = b.text[:i - 1] || b.text[i + 1:]
        FOR i IN range(1, length(a.text) + 2)
    ])
),
reach (origin, member) AS (
    SELECT tipo_reclamacao, tipo_reclamacao FROM types
    UNION
    SELECT origin, other FROM reach JOIN links ON one = member
)
SELECT
    this.tipo_reclamacao, this.total_reclamacoes,
    first(member ORDER BY peer.total_reclamacoes DESC, member) AS canonical_type,
    count(*) AS group_types,
    sum(peer.total_reclamacoes)::BIGINT AS group_requests
FROM reach
JOIN types AS this ON this.tipo_reclamacao = origin
JOIN types AS peer ON peer.tipo_reclamacao = member
GROUP BY ALL
