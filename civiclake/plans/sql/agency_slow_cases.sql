SELECT agencia, nome_agencia, count(*) AS casos_lentos
FROM {{key_pairs}}
WHERE trusted_class = 'Lenta'
GROUP BY ALL
