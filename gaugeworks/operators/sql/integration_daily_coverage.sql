WITH valid AS (SELECT * FROM meter_readings WHERE data IS NOT NULL AND intervaloLeituraMin > 0),
iv AS (
  SELECT idIntegracao, tag, codVar, intervaloLeituraMin AS i, count(*) AS n FROM valid GROUP BY 1, 2, 3, 4
),
mode AS (
  SELECT idIntegracao, tag, codVar, i AS iv FROM (
    SELECT *, row_number() OVER (PARTITION BY idIntegracao, tag, codVar ORDER BY n DESC, i ASC) AS rn FROM iv
  ) WHERE rn = 1
),
d AS (
  SELECT idIntegracao, tag, codVar, CAST(timezone('UTC', data) - INTERVAL 3 HOUR AS DATE) AS dia,
         count(DISTINCT data) AS received
  FROM valid GROUP BY 1, 2, 3, 4
),
j AS (
  SELECT d.idIntegracao, dia, received, CAST(floor(1440 / mode.iv) AS BIGINT) AS expected
  FROM d JOIN mode
    ON d.idIntegracao IS NOT DISTINCT FROM mode.idIntegracao
   AND d.tag IS NOT DISTINCT FROM mode.tag
   AND d.codVar IS NOT DISTINCT FROM mode.codVar
)
SELECT idIntegracao, dia, CAST(sum(received) AS BIGINT) AS received, CAST(sum(expected) AS BIGINT) AS expected,
       sum(received) / sum(expected) AS coverage
FROM j GROUP BY 1, 2
