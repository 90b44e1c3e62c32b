SELECT estacao,
       CASE WHEN valorConv < 1000000 THEN 'Baixo (< 1M)'
            WHEN valorConv < 5000000 THEN 'Médio (1M-5M)'
            WHEN valorConv < 10000000 THEN 'Alto (5M-10M)'
            ELSE 'Muito Alto (> 10M)' END AS faixa_valor,
       count(*) AS quantidade, avg(valorConv) AS valor_medio_faixa
FROM meter_readings
WHERE valorConv IS NOT NULL
GROUP BY 1, 2
