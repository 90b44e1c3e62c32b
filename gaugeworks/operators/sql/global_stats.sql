SELECT count(*) AS total_registros, avg(valorConv) AS valor_medio, min(valorConv) AS valor_minimo,
       max(valorConv) AS valor_maximo, stddev_samp(valorConv) AS desvio_padrao
FROM meter_readings
