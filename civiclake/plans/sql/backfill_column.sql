WITH latest AS (
    SELECT chave_unica, arg_max(status_analise, version) AS newest
    FROM {{request_versions}}
    GROUP BY ALL
)
SELECT facts.*
    EXCLUDE (tipo_canal_abertura)
    REPLACE (coalesce(newest, status_reclamacao) AS status_reclamacao)
FROM {{fact_table}} AS facts LEFT JOIN latest USING (chave_unica)
