SELECT bairro, count(*) AS total_reclamacoes FROM {{staging_table}} GROUP BY ALL
