SELECT * FROM meter_readings
WHERE idIntegracao = 'UMG-CNTR-000007-01'
  AND tag IN ('HistTotal', 'HistVazao')
  AND data >= TIMESTAMPTZ '2024-11-01 00:00:00-03:00'
  AND data < TIMESTAMPTZ '2025-07-01 00:00:00-03:00'
