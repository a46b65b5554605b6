SELECT
    agencia,
    count(*) FILTER (data_fechamento IS NULL) AS no_close,
    count(*) FILTER (year(data_fechamento) < 1901) AS ancient,
    count(*) FILTER (data_fechamento > as_of) AS future,
    count(*) FILTER (believable AND data_criacao IS NULL) AS no_creation,
    count(*) FILTER (believable AND micros < 0) AS before_creation,
    count(*) FILTER (valid) AS valid_closures,
    count(*) FILTER (valid AND together >= 5) AS bulk_closed
FROM (
    SELECT *, count(*) FILTER (valid) OVER (PARTITION BY agencia, data_fechamento) AS together
    FROM {{timed_requests}}
)
GROUP BY ALL
