SELECT estacao, count(*) AS total_registros, avg(valorConv) AS valor_medio,
       count(DISTINCT codVar) AS variaveis_unicas
FROM meter_readings
GROUP BY estacao
ORDER BY total_registros DESC
