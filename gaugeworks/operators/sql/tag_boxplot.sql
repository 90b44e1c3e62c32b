WITH v AS (SELECT tag, valorConv AS v FROM meter_readings WHERE valorConv IS NOT NULL),
q AS (
  SELECT tag, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY tag
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q),
wh AS (
  SELECT f.tag, min(CASE WHEN v.v >= lo_f THEN v.v END) AS low_whisker,
         max(CASE WHEN v.v <= hi_f THEN v.v END) AS high_whisker
  FROM f JOIN v ON f.tag IS NOT DISTINCT FROM v.tag
  GROUP BY f.tag
),
o AS (
  SELECT wh.tag, count(*) FILTER (WHERE v.v < low_whisker OR v.v > high_whisker) AS n_outliers
  FROM wh JOIN v ON wh.tag IS NOT DISTINCT FROM v.tag
  GROUP BY wh.tag
)
SELECT f.tag, n, q1, median, q3, low_whisker, high_whisker, n_outliers
FROM f JOIN wh ON f.tag IS NOT DISTINCT FROM wh.tag JOIN o ON f.tag IS NOT DISTINCT FROM o.tag
