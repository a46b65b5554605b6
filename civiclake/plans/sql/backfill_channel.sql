SELECT * FROM {{fact_table}}
