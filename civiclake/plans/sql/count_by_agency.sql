SELECT agencia, nome_agencia, count(*) AS total_reclamacoes FROM {{staging_table}} GROUP BY ALL
