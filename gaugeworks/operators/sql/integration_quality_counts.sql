SELECT idIntegracao, count(*) AS total_registros, count(valorConv) AS registros_com_valor,
       count(data) AS registros_com_data, count(estacao) AS registros_com_estacao,
       CAST(sum(CASE WHEN valorConv = 0 THEN 1 ELSE 0 END) AS BIGINT) AS registros_zero
FROM meter_readings
GROUP BY idIntegracao
