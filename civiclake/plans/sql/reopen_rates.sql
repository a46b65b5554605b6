WITH requests AS (
    SELECT
        arg_min(agencia, version) FILTER (status_analise = 'Resolvido') AS agencia,
        max(version) FILTER (source_row.status IN (
            'Open', 'In Progress', 'Started', 'Assigned', 'Pending', 'Email Sent', 'Unassigned',
            'Draft'
        )) > min(version) FILTER (status_analise = 'Resolvido') AS came_back
    FROM {{request_versions}}
    GROUP BY chave_unica
)
SELECT
    agencia,
    count(*) AS resolved,
    count(*) FILTER (came_back) AS reopened,
    reopened / resolved AS reopen_rate
FROM requests
WHERE agencia IS NOT NULL
GROUP BY agencia
