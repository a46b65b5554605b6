SELECT
    tipo_reclamacao,
    len(seconds) AS closures,
    seconds[(50 * closures + 99) // 100] AS p50_seconds,
    seconds[(90 * closures + 99) // 100] AS p90_seconds,
    seconds[(99 * closures + 99) // 100] AS p99_seconds,
    seconds[-1] AS max_seconds
FROM (
    SELECT tipo_reclamacao, list_sort(list(micros // 1000000)) AS seconds
    FROM {{timed_requests}}
    WHERE valid
    GROUP BY ALL
)
