SELECT (SELECT estacao FROM meter_readings LIMIT 1) AS estacao, count(*) AS total_medicoes,
       avg(valorConv) AS valor_medio, min(valorConv) AS valor_minimo, max(valorConv) AS valor_maximo
FROM meter_readings
