SELECT estacao, count(*) AS total_registros
FROM meter_readings
GROUP BY estacao
ORDER BY total_registros DESC, estacao ASC NULLS FIRST
