WITH q AS (
  SELECT quantile_cont(valorConv, 0.25) AS q1, quantile_cont(valorConv, 0.75) AS q3
  FROM meter_readings
)
SELECT m.*
FROM meter_readings m, q
WHERE valorConv < q1 - 1.5 * (q3 - q1) OR valorConv > q3 + 1.5 * (q3 - q1)
