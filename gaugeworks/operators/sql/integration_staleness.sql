WITH a AS (
  SELECT idIntegracao,
         max(CASE WHEN data <= TIMESTAMPTZ '2025-07-01 12:00:00+00' THEN data END) AS ultima_leitura,
         max(data_coleta) AS ultima_coleta,
         count(*) AS total_registros
  FROM meter_readings
  GROUP BY idIntegracao
)
SELECT idIntegracao, ultima_leitura, ultima_coleta, total_registros,
       (epoch_us(TIMESTAMPTZ '2025-07-01 12:00:00+00') - epoch_us(ultima_leitura)) / 3600000000.0 AS horas_sem_leitura
FROM a
ORDER BY horas_sem_leitura DESC NULLS LAST, idIntegracao NULLS FIRST
