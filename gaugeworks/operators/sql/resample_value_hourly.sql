WITH r AS (
  SELECT idIntegracao, tag, codVar, timezone('UTC', date_trunc('hour', timezone('UTC', data))) AS bucket,
         data, valorConv,
         row_number() OVER (
           PARTITION BY idIntegracao, tag, codVar, date_trunc('hour', timezone('UTC', data))
           ORDER BY data DESC, valorConv DESC) AS rn
  FROM meter_readings
  WHERE data IS NOT NULL AND valorConv IS NOT NULL
)
SELECT idIntegracao, tag, codVar, bucket, data AS data_ultima, valorConv AS valor FROM r WHERE rn = 1
