WITH c AS (
  SELECT lower(regexp_replace(trim(nfc_normalize(estacao)), '\s+', ' ', 'g')) AS estacao_canonica,
         estacao, codVar, valorConv
  FROM meter_readings
)
SELECT estacao_canonica, count(DISTINCT estacao) AS grafias, count(*) AS total_registros,
       avg(valorConv) AS valor_medio, count(DISTINCT codVar) AS variaveis_unicas
FROM c
GROUP BY estacao_canonica
ORDER BY total_registros DESC, estacao_canonica NULLS FIRST
