WITH v AS (SELECT valorConv AS v FROM meter_readings WHERE valorConv IS NOT NULL),
q AS (
  SELECT count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM v
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q),
wh AS (
  SELECT (SELECT min(v) FROM v, f WHERE v >= lo_f) AS low_whisker,
         (SELECT max(v) FROM v, f WHERE v <= hi_f) AS high_whisker
)
SELECT n, q1, median, q3, low_whisker, high_whisker,
       CASE WHEN n = 0 THEN NULL
            ELSE (SELECT count(*) FROM v, wh WHERE v < low_whisker OR v > high_whisker) END AS n_outliers
FROM f, wh
