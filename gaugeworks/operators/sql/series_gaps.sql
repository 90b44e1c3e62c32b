WITH valid AS (SELECT * FROM meter_readings WHERE data IS NOT NULL AND intervaloLeituraMin > 0),
iv AS (
  SELECT idIntegracao, tag, codVar, intervaloLeituraMin AS i, count(*) AS n FROM valid GROUP BY 1, 2, 3, 4
),
mode AS (
  SELECT idIntegracao, tag, codVar, i AS iv FROM (
    SELECT *, row_number() OVER (PARTITION BY idIntegracao, tag, codVar ORDER BY n DESC, i ASC) AS rn FROM iv
  ) WHERE rn = 1
),
pts AS (SELECT DISTINCT idIntegracao, tag, codVar, data FROM valid),
pr AS (
  SELECT idIntegracao, tag, codVar,
         lag(data) OVER (PARTITION BY idIntegracao, tag, codVar ORDER BY data) AS gap_start, data AS gap_end
  FROM pts
),
g AS (
  SELECT pr.idIntegracao, pr.tag, pr.codVar, gap_start, gap_end,
         CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 / mode.iv) AS BIGINT) - 1 AS missing
  FROM pr JOIN mode
    ON pr.idIntegracao IS NOT DISTINCT FROM mode.idIntegracao
   AND pr.tag IS NOT DISTINCT FROM mode.tag
   AND pr.codVar IS NOT DISTINCT FROM mode.codVar
  WHERE gap_start IS NOT NULL
)
SELECT * FROM g WHERE missing >= 1
