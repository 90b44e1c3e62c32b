SELECT estacao, CAST(timezone('UTC', data) - INTERVAL 3 HOUR AS DATE) AS dia, count(*) AS n,
       avg(valorConv) AS valor_medio, min(valorConv) AS valor_minimo, max(valorConv) AS valor_maximo
FROM meter_readings
WHERE valorConv IS NOT NULL AND data IS NOT NULL
GROUP BY 1, 2
