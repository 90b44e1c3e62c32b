WITH r AS (
  SELECT data_coleta, processamento_timestamp, idIntegracao, count(*) AS copies,
         sum(CASE WHEN (epoch_us(data_coleta) - epoch_us(data)) / 3600000000.0 > 48.0 THEN 1 ELSE 0 END) AS late
  FROM meter_readings
  GROUP BY data_coleta, processamento_timestamp, codVar, tag, idIntegracao, unidade, descricao, data,
           valorConv, valorConvFormat, estacao, codEst, codMed, intervaloLeituraMin
)
SELECT data_coleta, processamento_timestamp, CAST(sum(copies) AS BIGINT) AS total_registros,
       count(*) AS leituras_distintas, CAST(sum(copies) - count(*) AS BIGINT) AS copias_repetidas,
       count(DISTINCT idIntegracao) AS integracoes, CAST(sum(late) AS BIGINT) AS registros_atrasados
FROM r
GROUP BY data_coleta, processamento_timestamp
ORDER BY data_coleta NULLS FIRST, processamento_timestamp NULLS FIRST
