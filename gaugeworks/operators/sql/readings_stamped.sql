SELECT codVar, tag, idIntegracao, unidade, descricao, data, valorConv, valorConvFormat, estacao,
       codEst, codMed, intervaloLeituraMin,
       TIMESTAMPTZ '2025-07-01 12:00:00+00' AS data_coleta,
       TIMESTAMPTZ '2025-07-01 12:00:00+00' AS processamento_timestamp
FROM meter_readings
