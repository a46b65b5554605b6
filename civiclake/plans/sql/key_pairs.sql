-- Every request's agency with the days and speed class of every request that has its key.
WITH requests AS {{timed_requests}}
SELECT chave_unica, one.agencia, one.nome_agencia, other.days, other.trusted_class
FROM requests AS one JOIN requests AS other USING (chave_unica)
