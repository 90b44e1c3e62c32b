WITH d AS (
  SELECT idIntegracao, (epoch_us(data_coleta) - epoch_us(data)) / 3600000000.0 AS delay
  FROM meter_readings
  WHERE data IS NOT NULL AND data_coleta IS NOT NULL
)
SELECT idIntegracao, count(*) AS n_readings,
       CAST(sum(CASE WHEN delay > 48.0 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       max(delay) AS max_delay_hours
FROM d
GROUP BY idIntegracao
