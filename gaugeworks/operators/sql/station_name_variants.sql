WITH raw AS (
  SELECT estacao, count(*) AS n FROM meter_readings
  WHERE estacao IS NOT NULL AND trim(estacao) <> ''
  GROUP BY estacao
),
c AS (
  SELECT lower(regexp_replace(trim(nfc_normalize(estacao)), '\s+', ' ', 'g')) AS canonical, estacao, n FROM raw
)
SELECT canonical, estacao, n FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)
