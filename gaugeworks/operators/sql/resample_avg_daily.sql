SELECT idIntegracao, tag, codVar,
       timezone('UTC', date_trunc('day', timezone('UTC', data) - INTERVAL 3 HOUR) + INTERVAL 3 HOUR) AS bucket,
       count(*) AS n, avg(valorConv) AS valor_medio
FROM meter_readings
WHERE data IS NOT NULL AND valorConv IS NOT NULL
GROUP BY 1, 2, 3, 4
