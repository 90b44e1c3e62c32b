SELECT estacao, count(*) AS total_medicoes, avg(valorConv) AS valor_medio,
       min(valorConv) AS valor_minimo, max(valorConv) AS valor_maximo
FROM meter_readings
WHERE valorConv IS NOT NULL
GROUP BY estacao
ORDER BY total_medicoes DESC
