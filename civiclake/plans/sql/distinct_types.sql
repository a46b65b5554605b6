SELECT DISTINCT tipo_reclamacao FROM {{fact_table}}
