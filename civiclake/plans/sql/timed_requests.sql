-- Staging rows with what follows from their two times, as of the start of 2025.
SELECT
    * RENAME (categoria_tempo_resolucao AS staging_class),
    TIMESTAMP '2025-01-01' AS as_of,
    year(data_criacao) AS ano,
    epoch_us(data_fechamento) - epoch_us(data_criacao) AS micros,
    (data_fechamento BETWEEN TIMESTAMP '1901-01-01' AND as_of) IS TRUE AS believable,
    believable AND (micros >= 0) IS TRUE AS valid,
    if(believable AND micros IS NULL, NULL, if(valid, micros // 86400000000, 0)) AS days,
    if(days <= 7, 'Rápida', if(days <= 30, 'Média', 'Lenta')) AS trusted_class
FROM {{staging_table}}
