SELECT timezone('UTC', date_trunc('day', timezone('UTC', data) - INTERVAL 3 HOUR) + INTERVAL 3 HOUR) AS dia,
       avg(valorConv) AS valor_medio_dia, count(*) AS registros, stddev_samp(valorConv) AS variabilidade
FROM meter_readings
WHERE data IS NOT NULL
GROUP BY 1
ORDER BY 1
LIMIT 15
