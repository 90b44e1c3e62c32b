SELECT CAST(timezone('UTC', data) - INTERVAL 3 HOUR AS DATE) AS dia, count(*) AS registros
FROM meter_readings
WHERE data IS NOT NULL
GROUP BY 1
ORDER BY 1
LIMIT 10
