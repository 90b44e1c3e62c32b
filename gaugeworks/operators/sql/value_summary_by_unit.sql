SELECT unidade, count(*) AS total_registros, count(valorConv) AS total_valores,
       avg(valorConv) AS valor_medio, min(valorConv) AS valor_minimo, max(valorConv) AS valor_maximo
FROM meter_readings
GROUP BY unidade
ORDER BY total_registros DESC, unidade NULLS FIRST
