SELECT cep_incidente, cep_incidente_padrao, count(*) AS requests FROM {{staging_table}} GROUP BY ALL
