SELECT estacao, CAST(date_trunc('month', timezone('UTC', data) - INTERVAL 3 HOUR) AS DATE) AS mes,
       count(*) AS registros, count(valorConv) AS registros_com_valor, avg(valorConv) AS valor_medio
FROM meter_readings
WHERE data IS NOT NULL
GROUP BY 1, 2
