SELECT status_reclamacao, count(*) AS total FROM {{fact_table}} GROUP BY ALL
