SELECT codVar, tag, idIntegracao, unidade, descricao, data, valorConv, valorConvFormat, estacao,
       codEst, codMed, intervaloLeituraMin, data_coleta, processamento_timestamp
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY codVar, tag, idIntegracao, unidade, descricao, data, valorConv, valorConvFormat,
                 estacao, codEst, codMed, intervaloLeituraMin
    ORDER BY data_coleta ASC NULLS LAST, processamento_timestamp ASC NULLS LAST) AS rn
  FROM meter_readings
) WHERE rn = 1
