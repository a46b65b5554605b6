SELECT tipo_canal_abertura, count(*) AS total_reclamacoes FROM {{fact_table}} GROUP BY ALL
