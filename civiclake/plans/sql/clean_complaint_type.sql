SELECT
    complaint_type, tipo_reclamacao,
    CASE
        WHEN complaint_type IS NULL THEN 'missing'
        WHEN tipo_reclamacao IS NOT NULL THEN 'kept'
        WHEN list_bool_or([
            contains(lower(complaint_type), fragment)
            FOR fragment IN ['eval(', 'compile(', '<', '>', '&quot;', '-->', '.php', '/']
        ]) THEN 'blocked'
        ELSE 'short'
    END AS verdict,
    count(*) AS requests
FROM (SELECT source_row.complaint_type, tipo_reclamacao FROM {{staging_with_source}})
GROUP BY ALL
