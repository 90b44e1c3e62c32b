WITH p AS (
  SELECT idIntegracao, codVar, data, max(valorConv) AS v
  FROM meter_readings
  WHERE tag = 'HistTotal' AND data IS NOT NULL AND valorConv IS NOT NULL
  GROUP BY 1, 2, 3
),
l AS (
  SELECT idIntegracao, codVar, lag(data) OVER w AS data_anterior, data, v - lag(v) OVER w AS consumo
  FROM p
  WINDOW w AS (PARTITION BY idIntegracao, codVar ORDER BY data)
)
SELECT idIntegracao, codVar, data_anterior, data, consumo, consumo < 0 AS reset
FROM l WHERE data_anterior IS NOT NULL
