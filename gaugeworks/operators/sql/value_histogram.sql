WITH v AS (SELECT valorConv AS v FROM meter_readings WHERE valorConv IS NOT NULL),
b0 AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (
  SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
         CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi
  FROM b0 WHERE lo IS NOT NULL
),
c AS (
  SELECT least(CAST(floor((v - lo) / ((hi - lo) / 50.0)) AS INTEGER) + 1, 50) AS bin, count(*) AS n
  FROM v, b GROUP BY 1
),
g AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / 50.0) AS lower,
         lo + i * ((hi - lo) / 50.0) AS upper
  FROM b, range(1, 51) t(i)
)
SELECT g.bin, lower, upper, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c USING (bin)
ORDER BY bin
