WITH requests AS (
    SELECT cep_incidente_padrao, nullif(bairro, 'Não informado') AS known
    FROM {{staging_table}}
    WHERE cep_incidente_padrao IS NOT NULL
),
usual AS (
    SELECT cep_incidente_padrao, first(known ORDER BY n DESC, known) AS usual_borough
    FROM (SELECT *, count(*) AS n FROM requests WHERE known IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    cep_incidente_padrao, usual_borough,
    count(*) AS requests,
    count(*) FILTER (known = usual_borough) AS agreeing,
    count(*) FILTER (known <> usual_borough) AS conflicting,
    count(usual_borough) FILTER (known IS NULL) AS filled
FROM requests LEFT JOIN usual USING (cep_incidente_padrao)
GROUP BY ALL
