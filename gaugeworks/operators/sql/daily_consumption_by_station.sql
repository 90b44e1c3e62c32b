WITH p AS (
  SELECT idIntegracao, codVar, data, max(valorConv) AS v, max(estacao) AS estacao
  FROM meter_readings
  WHERE tag = 'HistTotal' AND data IS NOT NULL AND valorConv IS NOT NULL
  GROUP BY 1, 2, 3
),
l AS (
  SELECT estacao, data, v - lag(v) OVER (PARTITION BY idIntegracao, codVar ORDER BY data) AS consumo
  FROM p
)
SELECT estacao, CAST(timezone('UTC', data) - INTERVAL 3 HOUR AS DATE) AS dia,
       sum(consumo) AS consumo_total, count(*) AS n_pairs
FROM l WHERE consumo >= 0
GROUP BY 1, 2
