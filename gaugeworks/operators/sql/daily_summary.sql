SELECT CAST(timezone('UTC', data) - INTERVAL 3 HOUR AS DATE) AS data_medicao,
       count(*) AS registros_dia, avg(valorConv) AS valor_medio_dia
FROM meter_readings
WHERE data IS NOT NULL
GROUP BY 1
ORDER BY 1
LIMIT 10
